"""Reports and rollups over the stored readings table.

The table has no enforced key: overlapping polls and repeated loads leave
exact repeats, and revised values leave keys whose rows disagree.  Most
reports therefore start from :func:`dedupe_stored_readings`, one row per
``(station_name, observed_at)`` with a ``conflict`` flag, NaN rain counted
as null.

Scale notes: every rollup is a ``groupBy`` with map-side partial
aggregation, so a station holding a large share of the rows (the shared
reference station is loaded once per collector and window) costs one
partial row per task, not one huge group.  Per-station sequences (gaps,
rain events) are computed per station *and day* with a small per-day
summary stitching the day boundaries, so no task ever holds a station's
whole history.
"""

from __future__ import annotations

import datetime as dt
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.functions.cells import nan_to_null
from gaugeworks.functions.timeseries import day_of, hour_of, seconds_between
from gaugeworks.interim import dealt

KEY = ["station_name", "observed_at"]


def dedupe_stored_readings(stored: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """One row per key; values kept when all its rows agree, else a conflict.

    Agreement is decided with min/max per key (one aggregation, no
    distinct-count): levels agree when min equals max, rain agrees when it
    is null everywhere or present everywhere with min equal to max.  Rows
    that an earlier run flagged keep their flag.  ``within`` names columns that
    follow from the key: they are kept, and rows dealt out by them stay there.
    """
    rain = nan_to_null(F.col("rain_mm"))
    flagged = F.coalesce(F.col("conflict"), F.lit(False)) if "conflict" in stored.columns else F.lit(False)
    g = stored.groupBy(*KEY, *within).agg(
        F.max(flagged).alias("flagged"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("level_m").alias("lmin"),
        F.max("level_m").alias("lmax"),
        F.count(rain).alias("rcount"),
        F.min(rain).alias("rmin"),
        F.max(rain).alias("rmax"),
    )
    agree = ~F.col("flagged") & F.col("lmin").eqNullSafe(F.col("lmax")) & (
        (F.col("rcount") == 0) | ((F.col("rcount") == F.col("n_rows")) & (F.col("rmin") == F.col("rmax")))
    )
    return g.select(
        *KEY,
        F.when(agree, F.col("lmin")).alias("level_m"),
        F.when(agree, F.col("rmin")).alias("rain_mm"),
        (~agree).alias("conflict"),
        "n_rows",
        *within,
    )


def agreed_readings(stored: DataFrame) -> DataFrame:
    """Deduplicated readings whose stored rows agree (the input of rollups)."""
    return dedupe_stored_readings(stored).filter(~F.col("conflict")).select(*KEY, "level_m", "rain_mm")


def agreed_by_day(stored: DataFrame) -> DataFrame:
    """:func:`agreed_readings` with their ``day``, dealt out by station and day.

    Rows without a name or a time are left out.
    """
    known = stored.filter(F.col("station_name").isNotNull() & F.col("observed_at").isNotNull())
    by_day = dealt(known.withColumn("day", day_of(F.col("observed_at"))).filter(F.col("day").isNotNull()), "station_name", "day")
    return dedupe_stored_readings(by_day, within=("day",)).filter(~F.col("conflict")).select(*KEY, "level_m", "rain_mm", "day")


def latest_reading_per_station(stored: DataFrame) -> DataFrame:
    """Each stored name's most recent reading, for a live status board."""
    # Only the rows at each name's latest time are compared, not its history.
    latest = stored.groupBy("station_name").agg(F.max("observed_at").alias("observed_at"))
    return dedupe_stored_readings(stored.join(latest, KEY, "left_semi")).drop("n_rows")


def station_daily_coverage(stored: DataFrame) -> DataFrame:
    """Distinct reading times, times with rain and rows per station and day."""
    has_rain = nan_to_null(F.col("rain_mm")).isNotNull()
    per_time = stored.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"), F.max(has_rain).alias("has_rain"))
    return per_time.groupBy("station_name", day_of(F.col("observed_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_times"),
        F.count_if(F.col("has_rain")).alias("n_with_rain"),
        F.sum("n").alias("n_rows"),
    )


def daily_rain_totals(stored: DataFrame) -> DataFrame:
    """Rain per station and day, each reading time counted once."""
    return (
        agreed_readings(stored)
        .groupBy("station_name", day_of(F.col("observed_at")).alias("day"))
        .agg(
            F.coalesce(F.sum("rain_mm"), F.lit(0.0)).alias("rain_total"),
            F.count(F.lit(1)).alias("n_times"),
            F.count("rain_mm").alias("n_rain_times"),
        )
    )


def daily_level_range(stored: DataFrame) -> DataFrame:
    """Lowest, highest, first and last level per station and day."""
    return (
        agreed_readings(stored)
        .groupBy("station_name", day_of(F.col("observed_at")).alias("day"))
        .agg(
            F.min("level_m").alias("min_level"),
            F.max("level_m").alias("max_level"),
            F.min_by("level_m", "observed_at").alias("first_level"),
            F.max_by("level_m", "observed_at").alias("last_level"),
        )
    )


def hourly_level_means(stored: DataFrame) -> DataFrame:
    """One mean level per station and clock hour, with readings and rain."""
    return (
        agreed_readings(stored)
        .groupBy("station_name", hour_of(F.col("observed_at")).alias("hour"))
        .agg(
            F.avg("level_m").alias("mean_level"),
            F.count(F.lit(1)).alias("n_times"),
            F.coalesce(F.sum("rain_mm"), F.lit(0.0)).alias("rain_sum"),
        )
    )


def level_exceedance_quantiles(stored: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Levels exceeded 95, 50 and 5 percent of the time, per station.

    ``percentile_approx`` keeps a mergeable quantile sketch per station, so
    the aggregation combines map-side; its rank error is ``n / accuracy``.
    """
    q = F.percentile_approx("level_m", [0.05, 0.5, 0.95], accuracy)
    return (
        agreed_readings(stored)
        .groupBy("station_name")
        .agg(F.count(F.lit(1)).alias("n_times"), q.alias("q"))
        .select(
            "station_name",
            "n_times",
            F.col("q")[0].alias("level_q05"),
            F.col("q")[1].alias("level_q50"),
            F.col("q")[2].alias("level_q95"),
        )
    )


def consecutive_pairs(times: DataFrame, key: str = "station_name", ts: str = "observed_at", carry: tuple[str, ...] = ()) -> DataFrame:
    """Each distinct time with the previous distinct time of its key.

    Computed per (key, day) with ``lag``; the first time of a day takes the
    last time of the key's previous day with data, found on a one-row-per-day
    summary.  Returns ``key, prev_at, ts`` for every time that has a
    predecessor, and for each column of ``carry`` (one value per time) its
    value and, as ``prev_<column>``, the one before.
    """
    distinct = times.select(key, ts, *carry).distinct().withColumn("day", day_of(F.col(ts)))
    in_day = Window.partitionBy(key, "day").orderBy(ts)
    earlier = [F.lag(c).over(in_day).alias(f"prev_{c}") for c in carry]
    local = distinct.select(key, F.lag(ts).over(in_day).alias("prev_at"), ts, *carry, *earlier)
    days = distinct.groupBy(key, "day").agg(
        F.min(ts).alias("first_at"),
        F.max(ts).alias("last_at"),
        *(F.min_by(c, ts).alias(f"first_{c}") for c in carry),
        *(F.max_by(c, ts).alias(f"last_{c}") for c in carry),
    )
    by_day = Window.partitionBy(key).orderBy("day")
    boundary = days.select(
        key,
        F.lag("last_at").over(by_day).alias("prev_at"),
        F.col("first_at").alias(ts),
        *(F.col(f"first_{c}").alias(c) for c in carry),
        *(F.lag(f"last_{c}").over(by_day).alias(f"prev_{c}") for c in carry),
    )
    return local.unionByName(boundary).filter(F.col("prev_at").isNotNull())


def storm_level_response(stored: DataFrame, gap_minutes: int = 60, window_hours: float = 24) -> DataFrame:
    """How far and how fast each station's level rose after each storm.

    A storm is a rain event (see :func:`rain_events`).  Its response runs from
    its start to ``window_hours`` after its end, but ends where the station's
    next storm starts, so no reading counts for two.  ``level_before`` is the
    level at the start (null if none was measured then), ``peak_level`` the
    highest of the response and ``peak_at`` the first time it was reached.

    The history is dealt out once, by station and day.  Each day gets the storms
    whose response may reach it, so a reading finds its storm where it is.
    """
    readings = agreed_by_day(stored)
    storms = _events(readings, gap_minutes).select("station_name", "event_start", "event_end", "rain_total")
    until = day_of(F.col("event_end") + F.lit(dt.timedelta(hours=window_hours)))
    day = F.explode(F.sequence(day_of(F.col("event_start")), until)).alias("day")
    # All columns of the storms, so that this and the last join share what finds them.
    reached = storms.select("station_name", day, F.struct("event_start", "event_end", "rain_total").alias("storm"))
    days = reached.groupBy("station_name", "day").agg(F.collect_list("storm").alias("storms"))

    levels = readings.filter(F.col("level_m").isNotNull() & ~F.isnan("level_m")).join(days, ["station_name", "day"])
    storm = F.array_max(F.filter("storms", lambda s: s["event_start"] <= F.col("observed_at"))).alias("storm")
    met = levels.select("station_name", storm, "observed_at", "level_m")
    met = met.select("station_name", "storm.*", "observed_at", "level_m")
    in_time = seconds_between(F.col("event_end"), F.col("observed_at")) <= window_hours * 3600
    peaks = (
        met.filter(in_time)
        .groupBy("station_name", "event_start")
        .agg(
            F.max(F.when(F.col("observed_at") == F.col("event_start"), F.col("level_m"))).alias("level_before"),
            F.max("level_m").alias("peak_level"),
            F.min_by("observed_at", F.struct(-F.col("level_m"), F.col("observed_at"))).alias("peak_at"),
        )
    )
    return storms.join(peaks, ["station_name", "event_start"], "left")


def station_gaps(stored: DataFrame, stations: DataFrame, default_minutes: int = 60) -> DataFrame:
    """Stretches longer than twice a station's sampling interval with no reading.

    The interval comes from the catalog station with exactly that name
    (``default_minutes`` when there is none or it is unknown).
    ``missing`` is the gap in minutes divided by the interval, rounded down,
    minus one.
    """
    intervals = stations.groupBy("station_name").agg(F.min("sampling_minutes").alias("sampling_minutes"))
    pairs = consecutive_pairs(stored).join(intervals, "station_name", "left")
    interval = F.coalesce(F.col("sampling_minutes"), F.lit(default_minutes)).cast("double")
    minutes = seconds_between(F.col("prev_at"), F.col("observed_at")) / 60.0
    return pairs.filter(minutes > 2 * interval).select(
        "station_name",
        F.col("prev_at").alias("gap_start"),
        F.col("observed_at").alias("gap_end"),
        (F.floor(minutes / interval) - 1).cast("bigint").alias("missing"),
    )


def rain_events(stored: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Storm events: rainy readings no more than ``gap_minutes`` apart.

    Rainy readings (rain above 0) are ordered per station; a wait longer than
    the gap starts a new event.  Event starts are found per (station, day)
    with ``lag``; a per-day summary carries the open event across midnight.
    Each reading then takes the latest start at or before it and events are
    summed with a partial aggregation.
    """
    return _events(agreed_by_day(stored), gap_minutes)


def _events(readings: DataFrame, gap_minutes: int) -> DataFrame:
    """The rain events of :func:`agreed_by_day` readings."""
    gap = float(gap_minutes) * 60.0
    rainy = readings.filter(F.col("rain_mm") > 0).select("station_name", "observed_at", "rain_mm", "day")
    in_day = Window.partitionBy("station_name", "day").orderBy("observed_at")
    prev = F.lag("observed_at").over(in_day)
    local = rainy.withColumn("prev_at", prev).withColumn(
        "local_start", F.col("prev_at").isNotNull() & (seconds_between(F.col("prev_at"), F.col("observed_at")) > gap)
    )
    days = local.groupBy("station_name", "day").agg(
        F.min("observed_at").alias("first_at"),
        F.max("observed_at").alias("last_at"),
        F.max(F.when(F.col("local_start"), F.col("observed_at"))).alias("last_local_start"),
    )
    by_day = Window.partitionBy("station_name").orderBy("day")
    prev_last = F.lag("last_at").over(by_day)
    first_starts = prev_last.isNull() | (seconds_between(prev_last, F.col("first_at")) > gap)
    days = days.withColumn("first_is_start", first_starts).withColumn(
        "day_last_start",
        F.coalesce(F.col("last_local_start"), F.when(F.col("first_is_start"), F.col("first_at"))),
    )
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("carried_start", F.max("day_last_start").over(earlier)).select(
        "station_name", "day", "first_is_start", "carried_start"
    )
    is_start = F.when(F.col("prev_at").isNull(), F.col("first_is_start")).otherwise(F.col("local_start"))
    upto = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    assigned = local.join(days, ["station_name", "day"], "inner").withColumn(
        "event_start",
        F.coalesce(F.max(F.when(is_start, F.col("observed_at"))).over(upto), F.col("carried_start")),
    )
    return assigned.groupBy("station_name", "event_start").agg(
        F.max("observed_at").alias("event_end"),
        F.sum("rain_mm").alias("rain_total"),
        F.count(F.lit(1)).alias("n_rainy"),
    )


def stored_quality_report(stored: DataFrame) -> DataFrame:
    """Per stored name: rows, times, repeats, conflicting keys, null and NaN rain.

    Three partial aggregations: whole rows (NaN equal to NaN), then keys,
    then names.
    """
    whole = stored.groupBy("station_name", "observed_at", "level_m", "rain_mm").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("rain_mm").isNull()).alias("n_null"),
        F.count_if(F.isnan("rain_mm")).alias("n_nan"),
    )
    rain = nan_to_null(F.col("rain_mm"))
    keys = whole.groupBy(*KEY).agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("n_whole"),
        F.sum("n_null").alias("n_null"),
        F.sum("n_nan").alias("n_nan"),
        F.min("level_m").alias("lmin"),
        F.max("level_m").alias("lmax"),
        F.count(rain).alias("rcount"),
        F.min(rain).alias("rmin"),
        F.max(rain).alias("rmax"),
    )
    agree = (F.col("lmin") == F.col("lmax")) & (
        (F.col("rcount") == 0) | ((F.col("rcount") == F.col("n_whole")) & (F.col("rmin") == F.col("rmax")))
    )
    return keys.groupBy("station_name").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_times"),
        (F.sum("n") - F.sum("n_whole")).cast("bigint").alias("n_repeats"),
        F.count_if(~agree).alias("n_conflicts"),
        F.sum("n_null").cast("bigint").alias("n_null_rain"),
        F.sum("n_nan").cast("bigint").alias("n_nan_rain"),
        F.min("observed_at").alias("first_at"),
        F.max("observed_at").alias("last_at"),
    )


def stored_key_conflicts(stored: DataFrame) -> DataFrame:
    """Keys whose rows carry more than one (level, rain) version, NaN as null."""
    versions = stored.groupBy(*KEY, "level_m", nan_to_null(F.col("rain_mm")).alias("rain")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        versions.groupBy(*KEY)
        .agg(
            F.sum("n").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"),
            F.min("level_m").alias("min_level"),
            F.max("level_m").alias("max_level"),
        )
        .filter(F.col("n_versions") > 1)
    )


def name_key(names: pd.Series) -> pd.Series:
    """Matching key for station names: NFC, case-folded, trimmed, single spaces."""
    return names.map(
        lambda s: " ".join(unicodedata.normalize("NFC", s).casefold().split()) if isinstance(s, str) else None
    )


def orphan_stored_names(stored: DataFrame, stations: DataFrame) -> DataFrame:
    """Stored names the catalog no longer has, with a likely catalog match.

    The names are aggregated first (one row per distinct name), so the small
    Arrow-batched normalisation UDF only sees distinct names.
    """
    key = F.pandas_udf(name_key, "string")
    names = stored.groupBy("station_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("observed_at").alias("first_at"),
        F.max("observed_at").alias("last_at"),
    )
    catalog = stations.select("station_name").distinct()
    orphans = names.join(catalog, "station_name", "left_anti")
    catalog_keys = catalog.groupBy(key(F.col("station_name")).alias("name_key")).agg(
        F.min("station_name").alias("catalog_name")
    )
    return (
        orphans.withColumn("name_key", key(F.col("station_name")))
        .join(catalog_keys, "name_key", "left")
        .select("station_name", "n_rows", "first_at", "last_at", "catalog_name")
    )


def rewrite_readings_table(spark, table: str, new_location: str) -> DataFrame:
    """Replace an external readings table with its deduplicated rows.

    The deduplicated table (see :func:`dedupe_stored_readings`: one row per
    key, conflicting keys flagged with null values for review) is written to
    ``new_location`` first; only when that write has committed is the table
    pointed at the new files, so readers see the old rows or the new ones,
    never a mix, and the table exists at every moment.  The old files are
    left where they are.
    """
    if spark.catalog.getTable(table).tableType != "EXTERNAL":
        raise ValueError(f"{table} must be an external table: the files of a managed table belong to the catalog")
    dedupe_stored_readings(spark.table(table)).write.mode("errorifexists").parquet(new_location)
    missing = [f"{c} {t}" for c, t in (("conflict", "BOOLEAN"), ("n_rows", "BIGINT")) if c not in spark.table(table).columns]
    if missing:  # null in the old files
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(missing)})")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{new_location}'")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def level_rate_alerts(stored: DataFrame, max_rate: float = 0.5) -> DataFrame:
    """Consecutive agreed readings whose level changes faster than ``max_rate`` m/h.

    Flags sensor jumps before they spread into rollups.  Consecutive times
    come from :func:`consecutive_pairs` (per station and day, stitched at
    midnight), which carries the levels along.
    """
    pairs = consecutive_pairs(agreed_readings(stored), carry=("level_m",))
    hours = seconds_between(F.col("prev_at"), F.col("observed_at")) / 3600.0
    rate = (F.col("level_m") - F.col("prev_level_m")) / hours
    return pairs.select(
        "station_name", "prev_at", "observed_at", F.col("prev_level_m").alias("prev_level"), "level_m", rate.alias("rate_m_per_h")
    ).filter(F.abs(F.col("rate_m_per_h")) > max_rate)


PEAK_HOURS = (1, 3, 24)


def rain_intensity_peaks(stored: DataFrame, hours=PEAK_HOURS) -> DataFrame:
    """Highest rain per station over sliding windows of whole clock hours.

    Agreed readings are first rolled up to rain per station and clock hour
    (a partial aggregation), so the sliding windows run over one row per
    station-hour: bounded by the span of history, not by the number of
    stored rows.  For each window length the peak total (rounded to 6
    decimals) is returned with the start of the last hour of the earliest
    window reaching it.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    hourly = (
        agreed_readings(stored)
        .groupBy("station_name", hour_of(F.col("observed_at")).alias("hour"))
        .agg(F.coalesce(F.sum("rain_mm"), F.lit(0.0)).alias("rain"))
        .withColumn("hour_no", (seconds_between(epoch, F.col("hour")) / 3600).cast("bigint"))
    )
    ordered = Window.partitionBy("station_name").orderBy("hour_no")
    sums = {f"s{h}": F.round(F.sum("rain").over(ordered.rangeBetween(-(h - 1), 0)), 6) for h in hours}
    windows = hourly.withColumns(sums)
    aggs = []
    for h in hours:
        best = F.min_by(F.struct(F.col(f"s{h}").alias("total"), F.col("hour").alias("end")), F.struct(-F.col(f"s{h}"), F.col("hour")))
        aggs.append(best.alias(f"b{h}"))
    peaks = windows.groupBy("station_name").agg(*aggs)
    cols = ["station_name"]
    for h in hours:
        cols += [F.col(f"b{h}.total").alias(f"peak_{h}h"), F.col(f"b{h}.end").alias(f"peak_{h}h_end")]
    return peaks.select(*cols)
