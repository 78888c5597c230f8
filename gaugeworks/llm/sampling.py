"""Bounded samples for fitting a model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_sampled_ids(rows: DataFrame, ids: DataFrame, n: int) -> DataFrame:
    """The rows of ``n`` doc_ids of ``ids``, the same ones on every run.

    The ids with the smallest hashes are taken, so any ``n`` of them are a
    fair sample.  At most ``n`` of them are broadcast; the texts are not
    shuffled.  Further columns of ``ids`` come along.
    """
    few = ids.where("doc_id is not null").dropDuplicates(["doc_id"]).orderBy(F.xxhash64(F.col("doc_id").cast("bigint"), F.lit(7))).limit(n)
    return rows.join(F.broadcast(few), "doc_id")
