"""Water levels a day ahead, from each station's own recent trend.

The trend is the straight line through a station's last hours.  How much of
it lasts is learned from the station's history: at every earlier hour, the
level a day later is compared with the line drawn there.  A station whose
trends never last gets its present level; one that always keeps rising gets
the whole trend.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.functions.timeseries import seconds_between
from gaugeworks.operators.stored import hourly_level_means

#: Hours that a forecast reaches ahead.
AHEAD_HOURS = 24
#: Hours that the trend is drawn through.
TREND_HOURS = 12
#: Hourly means that a station needs for a forecast.
LEAST_HOURS = 24


def measured_hours(hourly: DataFrame) -> DataFrame:
    """Hours with a mean level: ``station_name``, ``hour``, ``hour_no`` (hours since 1970), ``mean_level``."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    hour_no = (seconds_between(epoch, F.col("hour")) / 3600).cast("bigint")
    return hourly.filter(~F.isnan("mean_level")).select("station_name", "hour", hour_no.alias("hour_no"), "mean_level")


def fit_trends(hours: DataFrame, ahead: int = AHEAD_HOURS, trend_hours: int = TREND_HOURS) -> DataFrame:
    """Per station: the level and slope of its last trend, and the share of it that lasts.

    Works on hourly means, so a station's window holds one row per hour of
    its history, however many readings it stored.
    """
    by_hour = Window.partitionBy("station_name").orderBy("hour_no")
    recent = by_hour.rangeBetween(-(trend_hours - 1), 0)
    slope = F.coalesce(F.regr_slope("mean_level", F.col("hour_no").cast("double")).over(recent), F.lit(0.0))
    lines = hours.withColumns(
        {
            "slope": slope,
            "middle": F.avg("hour_no").over(recent),
            "average": F.avg("mean_level").over(recent),
            "later": F.avg("mean_level").over(by_hour.rangeBetween(ahead, ahead)),
        }
    ).withColumn("level", F.col("average") + F.col("slope") * (F.col("hour_no") - F.col("middle")))
    trend = F.when(F.col("later").isNotNull(), F.col("slope") * ahead)
    kept = F.sum((F.col("later") - F.col("level")) * trend) / F.nullif(F.sum(trend * trend), F.lit(0.0))
    return lines.groupBy("station_name").agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.max("hour_no").alias("last_no"),
        F.max_by(F.struct("level", "slope"), "hour_no").alias("line"),
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(kept, F.lit(0.0)))).alias("lasting"),
    )


def forecast_levels(trends: DataFrame, wanted: DataFrame, ahead: int = AHEAD_HOURS, least_hours: int = LEAST_HOURS) -> DataFrame:
    """The forecast for each hour of ``wanted`` (``station_name``, ``hour_no``, further columns).

    Stations with fewer than ``least_hours`` hourly means get none.  Beyond
    ``ahead`` hours after the last mean the forecast stays level.
    """
    lead = F.least(F.col("hour_no") - F.col("last_no"), F.lit(ahead))
    level = F.col("line.level") + F.col("lasting") * F.col("line.slope") * lead
    known = trends.filter(F.col("n_hours") >= least_hours)
    return wanted.join(known, "station_name").select(*wanted.columns, level.alias("forecast_level"))


def level_forecast(stored: DataFrame) -> DataFrame:
    """Forecasts of the last 24 clock hours of every station beside the levels measured then.

    The forecasts use only what was measured before those hours.
    """
    hours = measured_hours(hourly_level_means(stored))
    last = F.max("hour_no").over(Window.partitionBy("station_name"))
    hours = hours.withColumn("held_out", F.col("hour_no") > last - AHEAD_HOURS)
    trends = fit_trends(hours.filter(~F.col("held_out")))
    wanted = hours.filter("held_out").select("station_name", "hour", "hour_no", F.col("mean_level").alias("actual_level"))
    return forecast_levels(trends, wanted).drop("hour_no")


def next_levels(stored: DataFrame) -> DataFrame:
    """Forecasts for the 24 hours after each station's latest hourly mean."""
    trends = fit_trends(measured_hours(hourly_level_means(stored)))
    coming = trends.select("station_name", F.explode(F.sequence(F.col("last_no") + 1, F.col("last_no") + AHEAD_HOURS)).alias("hour_no"))
    hour = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hour_no").cast("int"))
    return forecast_levels(trends, coming).select("station_name", hour.alias("hour"), "forecast_level")


def write_forecasts(stored: DataFrame, path: str) -> None:
    """Write :func:`next_levels` as a table to the new folder ``path``."""
    next_levels(stored).write.mode("errorifexists").parquet(path)
