"""Collection: landed exports to aligned readings, failing broken units whole.

Both landing channels share one core (:func:`measure_series` and the unit
checks around it):

    complete rows -> align rain onto level -> parse times -> type numbers
    -> fail units with a bad kept number -> drop failed units -> names

Partitioning: every step after the first shuffle keys on the unit
``(poll_id, station_id)`` or a superset of it (row key, unit + time text).
Rows are hash-partitioned by unit once (cells: level and rain rows each
once; pages: the parsed rows), and the de-duplication, the level/rain join
and the per-unit failure checks (window aggregates over the unit) run
co-partitioned, without further shuffles of the rows.  A unit is one
station's export for one poll window, so its size is bounded by the window
and the sampling rate; a busy station is spread across all its polls.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.functions.cells import is_number, parse_day_first
from gaugeworks.interim import dealt
from gaugeworks.operators.series import (
    SERIES_COLUMNS,
    UNIT,
    align_level_rain,
    align_sides,
    attach_station_name,
    drop_incomplete_rows,
    drop_unparsed_times,
    first_reason,
    normalize_cells,
    parse_measures,
)
from gaugeworks.sources.html_tables import parse_pages, spread_for_parsing, usable

READING_COLUMNS = [
    "station_name",
    "observed_at",
    "level_m",
    "rain_mm",
    "poll_id",
    "station_id",
    "level_row_no",
    "rain_row_no",
]

# Failure reasons, in the order they are checked; the first that applies wins.
ROW_REASONS = ["fetch", "bad_number"]


@dataclass
class Collected:
    """Readings of the units that succeeded, and one row per failed unit.

    Both are lazy.  ``readings`` is a single pass: failures are decided by
    window aggregates over the unit (the partitioning the rows already
    have), so no failure list is joined back.  ``failures`` is a separate
    pass of its own, run only when used.
    """

    readings: DataFrame
    failures: DataFrame


def _unit_window() -> Window:
    return Window.partitionBy(*UNIT)


def measure_series(series: DataFrame) -> DataFrame:
    """Complete rows -> aligned -> timed -> typed (with ``number_ok``)."""
    return parse_measures(drop_unparsed_times(align_level_rain(drop_incomplete_rows(series))))


def prepare_rows(rows: DataFrame, thousands: str = ",", decimal: str = ".") -> DataFrame:
    """Cell files to cleaned series rows: one shuffle by unit, then clean and de-duplicate.

    The shuffle comes first so the cleaning runs spread over the unit
    partitions whatever the layout of the landed files.  Copies of a landed
    row are equal in every column, so ``distinct`` drops them.
    """
    by_unit = dealt(rows.select(*SERIES_COLUMNS).filter(_unit_known()), *UNIT)
    return normalize_cells(by_unit, thousands, decimal).distinct()


def _unit_known():
    """Unit keys are never null in landed data.  Stating it once at the source
    lets both sides of the level/rain self-join share one scan and shuffle
    (otherwise the join infers this filter for one side only)."""
    return F.col("poll_id").isNotNull() & F.col("station_id").isNotNull()


def collect_rows(rows: DataFrame, stations: DataFrame, thousands: str = ",", decimal: str = ".") -> Collected:
    """Collect exports landed as cells (one row per table row).

    A unit needs at least one level and one rain row (else ``fetch``), and
    fails with ``bad_number`` when a kept level or matched rain value is not
    a number.  Level and rain rows are read, de-duplicated (copies are equal
    in every column) and shuffled by unit separately, so each row crosses
    the network once; the unit lists for the ``fetch`` check only carry the
    two key columns.
    """
    base = rows.select(*SERIES_COLUMNS).filter(_unit_known())

    def side(metric: str) -> DataFrame:
        return dealt(base.filter(F.col("metric") == metric), *UNIT).distinct()

    level_raw, rain_raw = side("level"), side("rain")
    level_units = level_raw.select(*UNIT).distinct().withColumn("has_level", F.lit(True))
    rain_units = rain_raw.select(*UNIT).distinct().withColumn("has_rain", F.lit(True))
    level = normalize_cells(level_raw.join(rain_units.select(*UNIT), UNIT, "left_semi"), thousands, decimal)
    rain = normalize_cells(rain_raw, thousands, decimal)
    measured = _flag_numbers(
        parse_measures(drop_unparsed_times(align_sides(drop_incomplete_rows(level), drop_incomplete_rows(rain))))
    )
    present = level_units.join(rain_units, UNIT, "full")
    fetch = present.filter(F.col("has_level").isNull() | F.col("has_rain").isNull()).select(
        *UNIT, F.lit("fetch").alias("reason")
    )
    failures = first_reason(fetch, _bad_number(measured), order=ROW_REASONS)
    return Collected(_named(measured, stations), failures)


def _flag_numbers(measured: DataFrame) -> DataFrame:
    """Add ``unit_ok``: every kept value of the unit is a number (window over the unit)."""
    return measured.withColumn("unit_ok", F.min("number_ok").over(_unit_window()))


def _bad_number(flagged: DataFrame) -> DataFrame:
    return flagged.filter(~F.col("unit_ok")).select(*UNIT).distinct().withColumn("reason", F.lit("bad_number"))


def _named(flagged: DataFrame, stations: DataFrame) -> DataFrame:
    kept = flagged.filter(F.col("unit_ok")).drop("unit_ok", "number_ok")
    return attach_station_name(kept, stations).select(*READING_COLUMNS)


def parse_landed_pages(pages: DataFrame) -> DataFrame:
    """The rows of every landed page, in the tasks that parsed them.

    Unusable pages are not parsed; they still give a marker row so the unit
    checks see them.
    """
    flagged = spread_for_parsing(
        pages.filter(_unit_known()).select(
            "page_id",
            "poll_id",
            "station_id",
            "metric",
            "fetched_at",
            usable(F.col("status"), F.col("body")).alias("usable"),
            "body",
        )
    )
    return parse_pages(flagged, keep=["page_id", "poll_id", "station_id", "metric", "fetched_at", "usable"], only_if="usable")


def parse_unit_pages(pages: DataFrame) -> DataFrame:
    """Parse every landed page once and hash-partition the result by unit."""
    return dealt(parse_landed_pages(pages), *UNIT)


def page_checks() -> dict[str, Column]:
    """Per-page flags whose maximum over a unit decides the page failures."""
    return {
        "level_ok": (F.col("metric") == "level") & F.col("usable"),
        "rain_ok": (F.col("metric") == "rain") & F.col("usable"),
        "no_table": F.col("usable") & F.col("width").isNull(),
        "bad_width": F.col("usable") & F.coalesce(F.col("width") != 3, F.lit(False)),
    }


def _page_reason() -> Column:
    return (
        F.when(~(F.col("level_ok") & F.col("rain_ok")), "fetch")
        .when(F.col("no_table"), "no_table")
        .when(F.col("bad_width"), "bad_width")
    )


def with_page_reason(parsed: DataFrame) -> DataFrame:
    """Parsed rows with ``page_reason``: the unit's page failure, null when sound.

    A unit's page of a metric is the first fetched one that is usable; further
    ones are no longer ``usable``, so that no row is collected twice.  All
    checks are window aggregates over the unit, on the partitioning that the
    rows already have.
    """
    w = _unit_window()
    of = {m: F.min(F.when((F.col("metric") == m) & F.col("usable"), F.struct("fetched_at", "page_id"))).over(w) for m in ("level", "rain")}
    first = F.when(F.col("metric") == "level", F.col("first_level.page_id")).when(F.col("metric") == "rain", F.col("first_rain.page_id"))
    parsed = parsed.withColumns({f"first_{m}": page for m, page in of.items()})
    parsed = parsed.withColumn("usable", F.col("usable") & F.coalesce(F.col("page_id") == first, F.lit(False)))
    checks = page_checks()
    flagged = parsed.withColumns({name: F.max(expr).over(w) for name, expr in checks.items()})
    return flagged.withColumn("page_reason", _page_reason()).drop(*checks, "first_level", "first_rain")


def bind_page_rows(parsed: DataFrame) -> DataFrame:
    """Name the three cells of each data row of a three-wide table.

    Copies of a page parse to the same rows and are kept once.
    """
    rows = parsed.filter(F.col("row_no").isNotNull() & F.col("usable") & (F.col("width") == 3))
    return rows.select(
        *UNIT,
        "metric",
        "page_id",
        "row_no",
        F.get("cells", 0).alias("station_code"),
        F.get("cells", 1).alias("ts_text"),
        F.get("cells", 2).alias("value_text"),
    ).distinct()


def page_outcomes(pages: DataFrame, thousands: str = ",", decimal: str = ".") -> DataFrame:
    """What became of each landed unit: ``reason`` (null when collected) and ``n_rows``."""
    return parsed_outcomes(parse_unit_pages(pages), thousands, decimal)


def parsed_outcomes(parsed: DataFrame, thousands: str = ",", decimal: str = ".") -> DataFrame:
    """:func:`page_outcomes` of pages that are parsed already.

    One pass over their rows.  A failed page reason stands on a row of its own
    beside the unit's readings, so nothing is read again to find it.
    """
    flagged = with_page_reason(parsed)
    # Rows without a reading stay as empty ones, so that every landed unit has an outcome.
    read = F.col("page_reason").isNull() & F.col("usable") & F.col("row_no").isNotNull()
    cell = lambda k: F.when(read, F.get("cells", k))
    rows = flagged.select(
        *UNIT,
        F.when(read, F.col("metric")).alias("metric"),
        F.when(read, F.col("row_no")).alias("row_no"),
        cell(0).alias("station_code"),
        cell(1).alias("ts_text"),
        cell(2).alias("value_text"),
        "page_reason",
    )
    rows = normalize_cells(rows.distinct(), thousands, decimal)
    complete = F.col("station_code").isNotNull() & F.col("ts_text").isNotNull() & F.col("value_text").isNotNull()
    values = lambda m: F.collect_list(F.when(complete & (F.col("metric") == m), F.col("value_text"))).alias(m)
    times = rows.groupBy(*UNIT, "ts_text").agg(values("level"), values("rain"), F.max("page_reason").alias("page_reason"))
    kept = parse_day_first(F.col("ts_text")).isNotNull() & (F.size("level") > 0)
    times = times.withColumn("n", F.when(kept, F.size("level") * F.greatest(F.lit(1), F.size("rain"))).otherwise(0))
    times = times.withColumn("bad", F.coalesce(kept, F.lit(False)) & F.exists(F.concat("level", "rain"), lambda v: ~is_number(v)))
    unit = times.groupBy(*UNIT).agg(F.max("page_reason").alias("page"), F.max("bad").alias("bad"), F.sum("n").alias("n"))
    reason = F.coalesce(F.col("page"), F.when(F.col("bad"), F.lit("bad_number")))
    return unit.select(*UNIT, reason.alias("reason"), F.when(reason.isNull(), F.col("n")).otherwise(0).alias("n_rows"))


def collect_pages(pages: DataFrame, stations: DataFrame, thousands: str = ",", decimal: str = ".") -> Collected:
    """Collect exports landed as HTML pages: the collector's main run.

    Page bodies are parsed once and the rows shuffled by unit once; the page
    checks and the bad-number check are window aggregates over the unit.  The
    failures alone are a pass of the same kind (see :func:`page_outcomes`).
    """
    series = page_series(parse_unit_pages(pages))
    failures = page_outcomes(pages, thousands, decimal).filter(F.col("reason").isNotNull()).select(*UNIT, "reason")
    return Collected(series_readings(series, stations, thousands, decimal), failures)


def page_series(parsed: DataFrame) -> DataFrame:
    """Cells of the sound units among parsed pages, in the form of landed cells."""
    sound = with_page_reason(parsed).filter(F.col("page_reason").isNull()).drop("page_reason")
    return bind_page_rows(sound).drop("page_id")


def series_readings(series: DataFrame, stations: DataFrame, thousands: str = ",", decimal: str = ".") -> DataFrame:
    """Readings of sound units, without those of units that keep a value that is no number."""
    return _named(_flag_numbers(measure_series(normalize_cells(series, thousands, decimal))), stations)


def usable_responses(pages: DataFrame) -> DataFrame:
    """Landed pages that can be read (status 200, non-empty body), each page once."""
    return (
        pages.filter(usable(F.col("status"), F.col("body")))
        .dropDuplicates(["page_id"])
        .select("poll_id", "station_id", "metric", "page_id", "body")
    )


def require_both_metrics(pages: DataFrame) -> DataFrame:
    """Usable pages of units that have both a usable level and a usable rain page.

    Only page metadata is shuffled; bodies are read just for the usability
    check.
    """
    ok = (
        pages.filter(usable(F.col("status"), F.col("body")))
        .select("poll_id", "station_id", "metric", "page_id")
        .dropDuplicates(["page_id"])
    )
    complete_units = (
        ok.groupBy(*UNIT)
        .agg(F.max(F.col("metric") == "level").alias("l"), F.max(F.col("metric") == "rain").alias("r"))
        .filter(F.col("l") & F.col("r"))
        .select(*UNIT)
    )
    return ok.join(complete_units, UNIT, "left_semi")


def bind_columns(pages: DataFrame) -> DataFrame:
    """Rows of usable three-wide tables with their cells named by position."""
    parsed = parse_unit_pages(pages)
    return bind_page_rows(parsed).select(
        *UNIT, "metric", "page_id", "row_no", "station_code", "ts_text", "value_text"
    )
