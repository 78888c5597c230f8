"""Checks on landed responses before collection.

A landed page is trusted when its poll is a known HTML poll, its station is
in the catalog, its metric is ``level`` or ``rain``, the transport
succeeded, it is the first page landed for its ``(poll, station, metric)``
and it was landed once.  Pages failing a check are quarantined with the
first failing reason; the others can be collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAGE_META = ["page_id", "poll_id", "station_id", "metric", "status", "fetched_at"]


def validate_landed_pages(pages: DataFrame, poll_runs: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per distinct page with a problem: ``page_id, problem, copies``.

    Copies of a page are identical, so the page's fields are taken from any
    copy.  Runs and stations are dimensions joined by key.
    """
    per_page = pages.select(*PAGE_META).groupBy("page_id").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.first(c).alias(c) for c in PAGE_META[1:]],
    )
    unit_metric = ["poll_id", "station_id", "metric"]
    firsts = per_page.groupBy(*unit_metric).agg(F.min(F.struct("fetched_at", "page_id")).alias("first_landed"))
    html_polls = poll_runs.filter(F.col("channel") == "html").select("poll_id", F.lit(True).alias("known_poll"))
    known = stations.select("station_id", F.lit(True).alias("known_station")).dropDuplicates(["station_id"])
    checked = (
        per_page.join(html_polls, "poll_id", "left")
        .join(known, "station_id", "left")
        .join(firsts, unit_metric, "left")
    )
    repeated = F.struct("fetched_at", "page_id") != F.col("first_landed")
    problem = (
        F.when(F.col("known_poll").isNull(), "unknown_poll")
        .when(F.col("known_station").isNull(), "unknown_station")
        .when(~F.coalesce(F.col("metric").isin("level", "rain"), F.lit(False)), "bad_metric")
        .when(F.col("status").isNull(), "transport_error")
        .when(F.coalesce(repeated, F.lit(False)), "unit_repeated")
        .when(F.col("copies") > 1, "landed_twice")
    )
    return checked.select("page_id", problem.alias("problem"), "copies").filter(F.col("problem").isNotNull())


def split_landed_pages(pages: DataFrame, problems: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean pages, and quarantined pages with their problem; each landed row is in one of them.

    A page landed twice is sound input, so one copy of it is clean and only
    the further copies are quarantined.
    """
    flagged = pages.join(problems.select("page_id", "problem"), "page_id", "left")
    twice = flagged.filter(F.col("problem") == "landed_twice")
    twice = twice.withColumn("copy", F.row_number().over(Window.partitionBy("page_id").orderBy("fetched_at")))
    clean = flagged.filter(F.col("problem").isNull()).unionByName(twice.filter("copy = 1").drop("copy")).drop("problem")
    others = flagged.filter(F.col("problem") != "landed_twice")
    return clean, others.unionByName(twice.filter("copy > 1").drop("copy"))


def write_landed_split(pages: DataFrame, problems: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write clean pages and quarantined pages to two separate Parquet folders."""
    clean, quarantined = split_landed_pages(pages, problems)
    clean.write.mode("errorifexists").parquet(clean_path)
    quarantined.write.mode("errorifexists").parquet(quarantine_path)
