"""Prepare a text corpus: filter, remove near copies, redact, mix and tokenize.

``STAGES`` lists the steps in order.  Each takes the session, what the step
before it kept, and the folder of tables, and returns the next documents;
:func:`run` writes every step's result to the shared folder and reads it
back, so a lost executor never costs more than one step.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.llm import mixing, ngram_join, personal_data, quality_rules, tree_encoding
from gaugeworks.interim import stored
from gaugeworks.sources.tables import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules or the classifier reject."""
    model = quality_rules.fit_quality(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return quality_rules.quality_rules(docs, model).where("kept").select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies."""
    classes = ngram_join.ngram_jaccard_join(docs)
    copies = classes.where("component_id != doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind in brackets."""
    found = personal_data.find_personal_data(docs, personal_data.fit_spans(docs))
    text = F.col("redacted_text")
    return found.withColumns({"text": text, "n_chars": F.length(text).cast("bigint")}).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources reach their target weights."""
    mixed = mixing.mix_sources(docs, mixing.plan_mix(docs))
    return mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    encoded = tree_encoding.encode_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return encoded.select(
        "doc_id",
        "source",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        "token_ids",
        F.col("decoded_text").eqNullSafe(F.coalesce("text", F.lit(""))).alias("round_trip"),
    )


STAGES = [
    ("quality rules", keep_good_quality),
    ("similar documents", keep_one_of_similar),
    ("personal data", redact_personal_data),
    ("source weights", mix_to_weights),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All steps over the documents of ``tables_dir``."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for _, step in STAGES:
        docs = stored(step(spark, docs, tables_dir), "corpus")
    return docs
