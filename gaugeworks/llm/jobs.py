"""The corpus operators applied to a folder of tables, with production parameters.

Each function takes the session and the folder and returns one row per
document, vector, page or message.  Tokenizer files are looked up in the
folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.llm import (
    embedding_duplicates,
    fill_in_middle,
    mixing,
    ngram_join,
    personal_data,
    phrase_fingerprints,
    quality_rules,
    token_counts,
    token_files,
    tree_encoding,
    web_archive,
    whitening,
)
from gaugeworks.interim import shared_folder
from gaugeworks.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents that share three quarters of their five-word shingles."""
    return ngram_join.ngram_jaccard_join(_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back from them."""
    path = shared_folder(spark, "archives")
    web_archive.write_archives(_table(spark, tables_dir, "pages"), path, "2024-05-01T00:00:00Z")
    return web_archive.page_records(web_archive.read_archives(spark, path, with_payload=False))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of embeddings with a cosine of 0.95 or more."""
    return embedding_duplicates.embedding_duplicates(_table(spark, tables_dir, "embeddings"))


def tokenized_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written to token files and read back from them."""
    path = shared_folder(spark, "tokens")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"), path, end_id=2)
    return token_files.read_token_files(spark, path)


def documents_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.fit_spans(docs))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s.startswith(kind))).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, personal_data.KINDS),
        F.sha2(F.array_join("base_spans", ","), 256).alias("base_sha256"),
        F.array_join("spans", ",").alias("spans"),
    )


def documents_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and the verdict of rules and classifier for every document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality_rules.fit_quality(docs, _table(spark, tables_dir, "labels"))
    return quality_rules.quality_rules(docs, model).drop("text")


def documents_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 512."""
    return token_counts.token_counts(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix by source weights takes of every document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    mixed = mixing.mix_sources(docs, mixing.plan_mix(docs))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def documents_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return tree_encoding.encoding_digests(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four whitened components of every embedding, one row each.

    ``deviation`` is null where it exceeds a long; :func:`whitening.whiten`
    gives it in full.
    """
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    fitted = whitening.fit_whitening(vectors, components=4)
    columns = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if fitted is None:
        return spark.createDataFrame([], columns)
    explained = F.array(*map(F.lit, fitted.explained.tolist())).cast("array<double>")
    return whitening.whiten(vectors, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.n).cast("bigint").alias("n"),
        F.col("deviation").try_cast("bigint").alias("deviation"),
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )


def middles_to_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cuts and digests of every document arranged for filling in its middle."""
    docs = _table(spark, tables_dir, "documents")
    return fill_in_middle.fill_in_middle(docs, with_text=False).drop("output")


def documents_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and its edited copy, and how alike they are."""
    return phrase_fingerprints.edit_likeness(_table(spark, tables_dir, "documents"))
