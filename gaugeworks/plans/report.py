"""Run reports: what happened to every expected station of every poll."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.operators.series import UNIT
from gaugeworks.plans.planning import expected_units

REASONS = ["fetch", "no_table", "bad_width", "bad_number"]


def run_report(poll_runs: DataFrame, stations: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per expected unit of each HTML poll: status, reason and readings given.

    ``outcomes`` has a row per landed unit (see
    :func:`gaugeworks.plans.collect.page_outcomes`).  An expected unit
    without one has no landed page and failed with ``fetch``.  Landed units
    nobody expected are ignored.
    """
    expected = expected_units(poll_runs.filter(F.col("channel") == "html"), stations)
    known = outcomes.withColumn("landed", F.lit(True))
    joined = expected.join(known, UNIT, "left")
    reason = F.coalesce(F.col("reason"), F.when(F.col("landed").isNull(), F.lit("fetch")))
    return joined.select(
        *UNIT,
        "station_name",
        F.when(reason.isNull(), "ok").otherwise("failed").alias("status"),
        reason.alias("reason"),
        F.when(reason.isNull(), F.col("n_rows")).otherwise(0).cast("bigint").alias("n_rows"),
    )


def poll_summary(poll_runs: DataFrame, report: DataFrame) -> DataFrame:
    """One row per HTML poll: expected, collected and failed units, readings."""
    per_poll = report.groupBy("poll_id").agg(
        F.count(F.lit(1)).alias("expected"),
        F.count_if(F.col("status") == "ok").alias("ok"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS],
        F.sum("n_rows").alias("readings"),
    )
    polls = poll_runs.filter(F.col("channel") == "html").select("poll_id")
    counted = ["expected", "ok", *REASONS, "readings"]
    return polls.join(per_poll, "poll_id", "left").select(
        "poll_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counted]
    )


def failure_trend(poll_runs: DataFrame, failures: DataFrame) -> DataFrame:
    """Failed units per station, reason and run date across polls.

    Shows stations that break repeatedly and how.  The runs table is a
    dimension joined by ``poll_id``.
    """
    days = poll_runs.select("poll_id", F.col("run_date").alias("day"))
    return (
        failures.join(days, "poll_id", "inner")
        .groupBy("station_id", "day", "reason")
        .agg(F.count(F.lit(1)).alias("n_failed"))
    )
