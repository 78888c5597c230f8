"""Quality flags for the stored history before it is published.

Each reading is compared with its neighbours in time.  Times whose rows
disagree, and levels that are not numbers, are passed over in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.functions.timeseries import day_of, seconds_between
from gaugeworks.interim import dealt
from gaugeworks.operators.stored import KEY, agreed_readings, consecutive_pairs, dedupe_stored_readings

#: Fastest level change, in metres per hour, taken as real where a station has no limit of its own.
DEFAULT_LIMIT = 0.5


def _levels(stored: DataFrame) -> DataFrame:
    return agreed_readings(stored).filter(~F.isnan("level_m")).select(*KEY, "level_m")


def level_rate_alerts_per_station(
    stored: DataFrame, stations: DataFrame, limits: DataFrame, default_limit: float = DEFAULT_LIMIT
) -> DataFrame:
    """Readings whose level changed faster than their station's limit since the one before.

    The limit is that of the catalog station with exactly that name, the
    smallest if several share it.  A rate equal to the limit (to 6 decimals)
    is no alert.
    """
    hours = seconds_between(F.col("prev_at"), F.col("observed_at")) / 3600
    return (
        consecutive_pairs(_levels(stored), carry=("level_m",))
        .join(_own_limits(stations, limits), "station_name", "left")
        .select(
            *KEY,
            "level_m",
            F.col("prev_at").alias("previous_at"),
            F.col("prev_level_m").alias("previous_level"),
            (F.abs(F.col("level_m") - F.col("prev_level_m")) / hours).alias("rate_m_h"),
            F.coalesce("own_limit", F.lit(default_limit)).alias("limit_m_h"),
        )
        .filter(F.round("rate_m_h", 6) > F.col("limit_m_h"))
    )


def _own_limits(stations: DataFrame, limits: DataFrame) -> DataFrame:
    """The limit of each catalog name, the smallest if several stations share it."""
    rate = F.col("max_rate_m_h")
    own = stations.join(limits.filter(rate.isNotNull() & ~F.isnan(rate)), "station_id")
    return own.groupBy("station_name").agg(F.min(rate).alias("own_limit"))


def _by_station_day(stored: DataFrame) -> DataFrame:
    """One row per stored key, dealt out by station and day, with the levels before and after it.

    ``level`` is what neighbours are compared by: null where the rows of a time
    disagree, the level is not a number, or the time is unknown.  ``before``,
    ``before_2`` and ``after`` are those next to it on the same day.
    """
    # Never null, so that joins on them put no filter below the shuffle and both uses of it share one.
    name = F.coalesce("station_name", F.lit(""))
    day = F.coalesce(day_of(F.col("observed_at")), F.lit("0001-01-01").cast("date"))
    by_day = dealt(stored.withColumns({"name": name, "day": day}), "name", "day")
    known = F.col("station_name").isNotNull() & F.col("observed_at").isNotNull()
    counts = ~F.col("conflict") & known & ~F.coalesce(F.isnan("level_m"), F.lit(False))
    readings = dedupe_stored_readings(by_day, within=("name", "day")).withColumn("counts", counts)
    readings = readings.withColumn("level", F.when(F.col("counts"), F.struct("observed_at", "level_m")))
    in_day = Window.partitionBy("name", "day", "counts").orderBy("observed_at")
    return readings.withColumns(
        {"before": F.lag("level").over(in_day), "before_2": F.lag("level", 2).over(in_day), "after": F.lead("level").over(in_day)}
    )


def _same(before: Column, level: Column, gap_hours: float) -> Column:
    """Whether a level is exactly the one before, no more than ``gap_hours`` later."""
    near = seconds_between(before["observed_at"], level["observed_at"]) <= gap_hours * 3600
    return F.coalesce(near & (before["level_m"] == level["level_m"]), F.lit(False))


def _day_borders(readings: DataFrame, gap_hours: float) -> DataFrame:
    """What each station's day needs to know of the days around it.

    The last two levels before the day and the first after it; whether its first
    level starts a stretch of equal levels, the start of the stretch that
    runs into it, and the end of the one that runs out of it.
    """
    starts = F.col("before").isNotNull() & ~_same(F.col("before"), F.col("level"), gap_hours)
    days = readings.groupBy("name", "day").agg(
        F.min("level").alias("first"),
        F.max("level").alias("last"),
        F.max("before").alias("last_2"),
        F.max(F.when(starts, F.col("level.observed_at"))).alias("last_start"),
        F.min(F.when(starts, F.col("before.observed_at"))).alias("first_end"),
    )
    by_day = Window.partitionBy("name").orderBy("day")
    days = days.filter(F.col("first").isNotNull()).withColumns(
        {
            "day_before": F.lag("last").over(by_day),
            "day_before_2": F.coalesce(F.lag("last_2").over(by_day), F.lag("last", 2).over(by_day)),
            "day_after": F.lead("first").over(by_day),
        }
    )
    days = days.withColumn("opens", ~_same(F.col("day_before"), F.col("first"), gap_hours))
    start = F.coalesce("last_start", F.when(F.col("opens"), F.col("first.observed_at")))
    end = F.when(F.col("opens"), F.col("day_before.observed_at"))
    earlier, later = by_day.rowsBetween(Window.unboundedPreceding, -1), by_day.rowsBetween(1, Window.unboundedFollowing)
    all_days = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    days = days.withColumns({"start": start, "end": F.coalesce(end, "first_end")})
    return days.select(
        "name",
        "day",
        "day_before",
        "day_before_2",
        "day_after",
        "opens",
        F.last("start", ignorenulls=True).over(earlier).alias("start_before"),
        F.coalesce(F.first("end", ignorenulls=True).over(later), F.max("last.observed_at").over(all_days)).alias("end_after"),
    )


def _turn(before: Column, level: Column) -> Column:
    """1 or -1 where the level rose or fell faster than the station's limit, else 0."""
    change = level["level_m"] - before["level_m"]
    rate = F.abs(change) / (seconds_between(before["observed_at"], level["observed_at"]) / 3600)
    return F.when(F.round(rate, 6) > F.col("limit"), F.nanvl(F.signum(change), F.lit(0.0))).otherwise(0.0)


def checked_readings(stored: DataFrame, stations: DataFrame, limits: DataFrame, stuck_hours: float = 24, gap_hours: float = 3) -> DataFrame:
    """One row per stored name and time with a ``flag``, the first that applies.

    ``conflict``: its rows disagree.  ``no_level``: the level is not a number.
    ``spike`` and ``jump``: the level changed too fast, and back again or not.
    ``stuck``: the level stayed exactly the same for ``stuck_hours``, with no
    wait above ``gap_hours`` between readings.  ``good``: all others.

    The history is dealt out once, by station and day; a row per day tells each
    day what it needs to know of the others.
    """
    readings = _by_station_day(stored)
    own = _own_limits(stations, limits).select(F.col("station_name").alias("name"), "own_limit")
    borders = _day_borders(readings, gap_hours).join(own, "name", "left")
    known = readings.join(borders, ["name", "day"], "left").withColumns(
        {
            "limit": F.coalesce("own_limit", F.lit(DEFAULT_LIMIT)),
            "before_2": F.coalesce("before_2", F.when(F.col("before").isNull(), F.col("day_before_2")).otherwise(F.col("day_before"))),
            "starts": F.when(F.col("before").isNull(), F.col("opens")).otherwise(~_same(F.col("before"), F.col("level"), gap_hours)),
            "before": F.coalesce("before", "day_before"),
            "after": F.coalesce("after", "day_after"),
        }
    )
    level, before = F.col("level"), F.col("before")
    # A spike is left as fast as it was reached, the other way; the return from it is no jump.
    turns = known.withColumns(
        {"turn": _turn(before, level), "turn_before": _turn(F.col("before_2"), before), "turn_after": _turn(level, F.col("after"))}
    )
    in_day = Window.partitionBy("name", "day", "counts").orderBy("observed_at")
    start = F.last(F.when(F.col("starts"), F.col("observed_at")), ignorenulls=True).over(in_day.rowsBetween(Window.unboundedPreceding, 0))
    end = F.first(F.when(F.col("starts"), before["observed_at"]), ignorenulls=True).over(in_day.rowsBetween(1, Window.unboundedFollowing))
    stretch = seconds_between(F.coalesce(start, "start_before"), F.coalesce(end, "end_after"))
    flag = (
        F.when(F.col("conflict"), "conflict")
        .when(F.isnan("level_m"), "no_level")
        .when(~F.col("counts"), "good")
        .when(F.col("turn") * F.col("turn_after") == -1, "spike")
        .when((F.col("turn") != 0) & (F.col("turn") * F.col("turn_before") != -1), "jump")
        .when(F.col("stretch") >= stuck_hours * 3600, "stuck")
        .otherwise("good")
    )
    return turns.withColumn("stretch", stretch).select(*KEY, "level_m", "rain_mm", flag.alias("flag"))


def write_checked(checked: DataFrame, good_path: str, flagged_path: str) -> None:
    """Write good readings for publication, and all others with their flag, to two new folders."""
    checked.filter("flag = 'good'").drop("flag").write.mode("errorifexists").parquet(good_path)
    checked.filter("flag != 'good'").write.mode("errorifexists").parquet(flagged_path)
