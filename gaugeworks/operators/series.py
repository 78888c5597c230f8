"""Operators on export series: cleaning, alignment, typing and quarantine.

A *series row* is one table row of one export: ``poll_id, station_id,
metric, row_no, station_code, ts_text, value_text``.  A *unit* is
``(poll_id, station_id)``: one station in one poll, the grain at which a
collection either succeeds whole or fails whole.

All functions are narrow DataFrame transformations or joins on the unit
plus the time text; none collects data to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.cells import (
    clean_text,
    clean_value,
    is_number,
    parse_day_first,
    to_number,
)

UNIT = ["poll_id", "station_id"]
ROW_KEY = ["poll_id", "station_id", "metric", "row_no"]
SERIES_COLUMNS = ["poll_id", "station_id", "metric", "row_no", "station_code", "ts_text", "value_text"]
ALIGNED_COLUMNS = ["poll_id", "station_id", "ts_text", "level_text", "rain_text", "level_row_no", "rain_row_no"]


def dedupe_landed_rows(rows: DataFrame) -> DataFrame:
    """One row per ``(poll_id, station_id, metric, row_no)``.

    A cell file read twice repeats its rows exactly (every column equal), so
    a plain ``distinct`` -- a hash aggregation, combined map-side -- removes
    the copies; a time repeated under another ``row_no`` stays.
    """
    return rows.distinct()


def normalize_cells(series: DataFrame, thousands: str = ",", decimal: str = ".") -> DataFrame:
    """Clean the three text cells of series rows.

    White space is trimmed and collapsed, missing-value tokens become null,
    and numeric-looking values lose their thousands marks and get ``.`` as
    the decimal mark.  Code and time cells are never touched by the marks.
    """
    return series.withColumns(
        {
            "station_code": clean_text(F.col("station_code")),
            "ts_text": clean_text(F.col("ts_text")),
            "value_text": clean_value(F.col("value_text"), thousands, decimal),
        }
    )


def drop_incomplete_rows(series: DataFrame) -> DataFrame:
    """Keep rows whose station code, time and value are all present."""
    return series.filter(
        F.col("station_code").isNotNull() & F.col("ts_text").isNotNull() & F.col("value_text").isNotNull()
    )


def align_level_rain(series: DataFrame) -> DataFrame:
    """Left-join each unit's rain rows onto its level rows by exact time text.

    m level rows and n rain rows sharing a text give m*n rows; a level row
    with no partner keeps null rain; unmatched rain rows are lost.  The
    station code plays no part, and texts must match exactly.
    """
    def side(metric: str) -> Column:
        return F.collect_list(F.when(F.col("metric") == metric, F.struct("value_text", "row_no"))).alias(metric)

    # Grouping reads the rows once, where a self-join reads (and parses) them
    # twice; a group holds only the repeats of one time in one unit.
    times = series.groupBy(*UNIT, "ts_text").agg(side("level"), side("rain"))
    pairs = times.select(*UNIT, "ts_text", F.explode("level").alias("level"), "rain").withColumn("rain", F.explode_outer("rain"))
    return pairs.select(
        *UNIT,
        "ts_text",
        F.col("level.value_text").alias("level_text"),
        F.col("rain.value_text").alias("rain_text"),
        F.col("level.row_no").alias("level_row_no"),
        F.col("rain.row_no").alias("rain_row_no"),
    )


def align_sides(level_rows: DataFrame, rain_rows: DataFrame) -> DataFrame:
    """:func:`align_level_rain` for level and rain rows held apart."""
    level = level_rows.select(
        *UNIT, "ts_text", F.col("value_text").alias("level_text"), F.col("row_no").alias("level_row_no")
    )
    rain = rain_rows.select(
        *UNIT, "ts_text", F.col("value_text").alias("rain_text"), F.col("row_no").alias("rain_row_no")
    )
    return level.join(rain, [*UNIT, "ts_text"], "left").select(*ALIGNED_COLUMNS)


def drop_unparsed_times(aligned: DataFrame) -> DataFrame:
    """Parse the shared time text and drop rows where it is not a valid time."""
    return (
        aligned.withColumn("observed_at", parse_day_first(F.col("ts_text")))
        .filter(F.col("observed_at").isNotNull())
        .select(*UNIT, "observed_at", "level_text", "rain_text", "level_row_no", "rain_row_no")
    )


def parse_measures(timed: DataFrame) -> DataFrame:
    """Type level and rain texts; ``number_ok`` is false for a non-number.

    A null rain text (no partner) is fine; a present one must be a number.
    """
    level_ok = F.coalesce(is_number(F.col("level_text")), F.lit(False))
    rain_ok = F.col("rain_text").isNull() | F.coalesce(is_number(F.col("rain_text")), F.lit(False))
    return timed.select(
        *UNIT,
        "observed_at",
        to_number(F.col("level_text")).alias("level_m"),
        to_number(F.col("rain_text")).alias("rain_mm"),
        (level_ok & rain_ok).alias("number_ok"),
        "level_row_no",
        "rain_row_no",
    )


def bad_number_units(measured: DataFrame) -> DataFrame:
    """Units with at least one row whose kept value is not a number."""
    return (
        measured.filter(~F.col("number_ok"))
        .select(*UNIT)
        .distinct()
        .withColumn("reason", F.lit("bad_number"))
    )


def missing_metric_units(rows: DataFrame) -> DataFrame:
    """Units lacking a level or a rain export, reason ``fetch``."""
    return (
        rows.groupBy(*UNIT)
        .agg(
            F.max(F.col("metric") == "level").alias("has_level"),
            F.max(F.col("metric") == "rain").alias("has_rain"),
        )
        .filter(~(F.col("has_level") & F.col("has_rain")))
        .select(*UNIT, F.lit("fetch").alias("reason"))
    )


def first_reason(*failures: DataFrame, order: list[str]) -> DataFrame:
    """Combine failure candidates into one row per unit with the first reason.

    Each candidate set has at most one row per unit.  They are combined
    with full outer joins on the unit rather than a union: the inputs are
    already partitioned by unit, and a join keeps that partitioning valid
    for the quarantine anti-join that follows.
    """
    rank = {r: i for i, r in enumerate(order)}
    combined = None
    for i, f in enumerate(failures):
        part = f.select(*UNIT, F.col("reason").alias(f"reason_{i}"))
        combined = part if combined is None else combined.join(part, UNIT, "full")
    reasons = [F.col(f"reason_{i}") for i in range(len(failures))]
    ranks = F.create_map(*[x for r, i in rank.items() for x in (F.lit(r), F.lit(i))])
    candidates = [F.when(c.isNotNull(), F.struct(ranks[c].alias("rank"), c.alias("reason"))) for c in reasons]
    best = F.array_min(F.array(*candidates))
    return combined.select(*UNIT, best["reason"].alias("reason"))


def quarantine_failed_stations(rows: DataFrame, failures: DataFrame) -> DataFrame:
    """Drop every row of a failed unit; other units, even of the same station, stay."""
    return rows.join(failures.select(*UNIT), UNIT, "left_anti")


def attach_station_name(rows: DataFrame, stations: DataFrame) -> DataFrame:
    """Label rows with the catalog name of their ``station_id``.

    The name is copied exactly (spaces, case, Unicode form), since stored
    readings key on it.  Rows of stations missing from the catalog drop out.
    The catalog is a dimension; Spark broadcasts it when its size is under
    the broadcast threshold and shuffles otherwise.
    """
    return rows.join(stations.select("station_id", "station_name"), "station_id", "inner")


def project_readings(batch: DataFrame) -> DataFrame:
    """The stored shape: name, time, level and rain, repeats kept."""
    return batch.select("station_name", "observed_at", "level_m", "rain_mm")


def downcast_measures(batch: DataFrame, columns=("level_m", "rain_mm"), tol: float = 5e-4) -> DataFrame:
    """Opt-in narrowing of a unit's values to 32-bit floats.

    For each unit and column separately: when every non-null value stays
    within ``tol`` of its nearest 32-bit float, all become that float
    (written back as doubles, so 12.34 becomes 12.34000015258789);
    otherwise the column is left as it is for that unit.  The per-unit
    error is a window ``max`` over the unit, which reuses the unit
    partitioning of collected batches instead of a self-join.
    """
    from pyspark.sql import Window

    from gaugeworks.functions.cells import to_float32

    unit = Window.partitionBy(*UNIT)
    narrowed = {}
    for c in columns:
        err = F.max(F.abs(F.col(c) - to_float32(F.col(c)))).over(unit)
        narrowed[c] = F.when(F.coalesce(err <= tol, err.isNull()), to_float32(F.col(c))).otherwise(F.col(c))
    return batch.withColumns(narrowed)
