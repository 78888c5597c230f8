"""Between the steps of a job: tables in the folder that all executors share, and dealing out rows.

A table written there cuts the lineage: when an executor is lost, later
stages read the files again instead of recomputing what made them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new path under the session's checkpoint folder.

    Only a local session without such a folder gets one of its own; on a
    cluster a missing ``spark.checkpoint.dir`` is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gaugeworks-"))
        base = spark.sparkContext.getCheckpointDir()
    return f"{base}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back."""
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt out by ``keys`` to as many tasks as ``spark.sql.shuffle.partitions`` says.

    Without a number, adaptive execution packs partitions together by their
    compressed size.  Readings take a few bytes each there and a hundred times
    as many in memory, so that one task would get tens of millions of them.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
