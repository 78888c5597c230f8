"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gaugeworks.interim import shared_folder


def join_aggregate(rows: DataFrame, totals: DataFrame, key: str) -> DataFrame:
    """``rows`` with what an aggregation by the bigint ``key`` gave for theirs.

    Spark splits a key with very many rows only if both sides come straight
    from a shuffle.  The aggregate is dealt by ``key`` already, so it is
    joined by the key's complement, for which Spark has to deal it anew.
    """
    totals = totals.select(F.bitwise_not(key).alias("complement"), *(c for c in totals.columns if c != key))
    return rows.join(totals, F.col(key) == F.bitwise_not("complement")).drop("complement")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches.

    ``links`` has two bigint columns ``a`` and ``b``.  Returns ``node`` and
    ``component``, one row per id that some link between two different ids
    holds; an empty table gives an empty one.  Each turn hooks the
    neighbours of every node onto the smallest of them, first the larger
    neighbours, then the smaller, so the number of turns grows with the
    logarithm of the longest chain.  Minima are aggregated before they are
    shuffled, and a node with very many links is split by the skew join (see
    :func:`join_aggregate`).
    """
    spark = links.sparkSession
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    while True:
        seen = Observation()
        path = shared_folder(spark, "components")
        marks = (F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("mark"))
        edges.observe(seen, *marks).write.parquet(path)
        edges = spark.read.schema("a bigint, b bigint").parquet(path)
        now = (seen.get["n"], seen.get["mark"])
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = now
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        larger = join_aggregate(both, low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = join_aggregate(larger, low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = smaller.union(low).distinct()
