"""Daily level summaries that answer for any range of days.

A summary holds a mergeable quantile sketch of a station's levels on one day.
Merging the sketches of some days gives the quantiles of all their readings,
without the readings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.functions.timeseries import day_of
from gaugeworks.operators.stored import agreed_readings

#: Size of a sketch: exact up to so many levels, and within about 0.2 % of the ranks beyond.
SKETCH_SIZE = 2000
#: Steps in which the share of levels below a given one is found.
RANKS = 400
QUANTILES = {"low_level": 0.1, "median_level": 0.5, "high_level": 0.9}


def daily_level_summaries(stored: DataFrame) -> DataFrame:
    """Per station and day with readings: ``n``, ``last_level`` and the ``levels`` sketch."""
    readings = agreed_readings(stored).filter(~F.isnan("level_m"))
    return readings.groupBy("station_name", day_of(F.col("observed_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.max_by("level_m", "observed_at").alias("last_level"),
        F.kll_sketch_agg_double("level_m", F.lit(SKETCH_SIZE)).alias("levels"),
    )


def write_summaries(stored: DataFrame, path: str) -> None:
    """Write the daily summaries as a table to the new folder ``path``."""
    daily_level_summaries(stored).write.mode("errorifexists").parquet(path)


def _with_ranks(summaries: DataFrame) -> DataFrame:
    """Adds ``ranks``, the levels at every further ``1 / RANKS`` of the sketch ``merged``."""
    shares = F.array(*(F.lit(k / RANKS) for k in range(1, RANKS + 1)))
    return summaries.withColumn("ranks", F.kll_sketch_get_quantile_double("merged", shares)).drop("merged")


def _quantiles() -> list[Column]:
    return [F.get("ranks", round(q * RANKS) - 1).alias(name) for name, q in QUANTILES.items()]


def level_quantiles(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Low, median and high level of each station over the days ``first`` to ``last``."""
    merged = F.kll_merge_agg_double("levels", F.lit(SKETCH_SIZE)).alias("merged")
    days = summaries.filter(F.col("day").between(first, last)).groupBy("station_name").agg(F.sum("n").alias("n"), merged)
    return _with_ranks(days).select("station_name", "n", *_quantiles())


def daily_level_percentiles(summaries: DataFrame, window_days: int = 30) -> DataFrame:
    """How each day's last level stood among the station's levels of the days before.

    ``percentile`` is the share of the window's levels, in percent, that are
    at most ``last_level``.  The window is the ``window_days`` dates before
    the day; with no reading in it, ``n_window`` is 0 and the rest null.
    """
    number = F.date_diff("day", F.lit("1970-01-01").cast("date"))
    before = Window.partitionBy("station_name").orderBy(number).rangeBetween(-window_days, -1)
    windows = summaries.select(
        "station_name",
        "day",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_window"),
        "last_level",
        F.kll_merge_agg_double("levels", F.lit(SKETCH_SIZE)).over(before).alias("merged"),
    )
    ranked = _with_ranks(windows.withColumn("merged", F.when(F.col("n_window") > 0, F.col("merged"))))
    reached = F.size(F.filter("ranks", lambda level: level <= F.col("last_level")))
    # Rounded up to whole readings, which makes it exact for windows of up to RANKS readings.
    percentile = 100 * F.ceil(reached * F.col("n_window") / RANKS) / F.col("n_window")
    return ranked.select(
        "station_name", "day", "n_window", "last_level", F.when(F.col("n_window") > 0, percentile).alias("percentile"), *_quantiles()
    )
