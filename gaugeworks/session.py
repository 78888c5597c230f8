"""Session settings the jobs are tuned for.

The jobs only use the session they are given; this helper builds one for
command-line runs and local tests.  Adaptive execution re-plans joins and
partition counts from runtime sizes (a small failure list becomes a
broadcast, tiny shuffles are coalesced, skewed partitions are split).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings (for local runs and tests)."""
    builder = SparkSession.builder.master(master).appName("gaugeworks")
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()

