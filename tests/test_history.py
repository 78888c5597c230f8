"""Storm response, forecasts, daily summaries, audit, backfill and renaming on rows built here.

Station names and values are made up for the tests.
"""

import datetime as dt
import math
import re

import numpy as np

from gaugeworks import jobs
from gaugeworks.operators import forecast, summaries
from gaugeworks.operators.checks import checked_readings, write_checked
from gaugeworks.operators.stored import storm_level_response
from gaugeworks.sources.tables import  READINGS_SCHEMA, STATIONS_SCHEMA

NAN = float("nan")


def at(day, hour=0, minute=0):
    return dt.datetime(2024, 5, day, hour, minute)


def test_storm_response_stops_at_window_and_next_storm(spark):
    rows = [
        ("S", at(1, 22), 1.0, 2.0),  # first storm
        ("S", at(2, 3), 1.4, 0.0),
        ("S", at(2, 22), 1.4, None),  # window's last moment, no higher
        ("S", at(2, 22, 1), 9.0, None),  # too late
        ("S", at(4, 0), NAN, 1.0),  # second storm, no level at its start
        ("S", at(4, 5), 3.0, 0.0),
        ("S", at(4, 8), 5.0, 4.0),  # third storm: ends the second's response
        ("S", at(4, 9), 4.0, 4.0),
        ("T", at(1, 0), NAN, 1.0),
        ("S", at(1, 21), 7.0, 0.0),  # before any storm
    ]
    found = storm_level_response(spark.createDataFrame(rows + rows[:2], READINGS_SCHEMA))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [
            ("S", at(1, 22), at(1, 22), 2.0, 1.0, 1.4, at(2, 3)),
            ("S", at(4, 0), at(4, 0), 1.0, None, 3.0, at(4, 5)),
            ("S", at(4, 8), at(4, 9), 8.0, 5.0, 5.0, at(4, 8)),
            ("T", at(1, 0), at(1, 0), 1.0, None, None, None),
        ],
        key=str,
    )


def test_forecasts_beat_the_last_mean_and_see_no_held_out_hour(spark, small_tables, tmp_path):
    stored = spark.read.schema(READINGS_SCHEMA).parquet(f"{small_tables}/stored_readings.parquet")
    found = jobs.level_forecast(spark, small_tables).toPandas()
    hourly = forecast.measured_hours(forecast.hourly_level_means(stored)).toPandas()
    last = hourly.groupby("station_name").hour_no.transform("max")
    before = hourly[hourly.hour_no <= last - 24].sort_values("hour_no").groupby("station_name")
    means = before.mean_level.last()[before.size() >= 24]
    held = hourly[(hourly.hour_no > last - 24) & hourly.station_name.isin(means.index)]
    assert len(found) == len(held) and set(zip(found.station_name, found.hour)) == set(zip(held.station_name, held.hour))
    assert np.isfinite(found.forecast_level).all()
    errors = (found.forecast_level - found.actual_level).abs().median()
    assert errors < (found.station_name.map(means) - found.actual_level).abs().median()
    forecast.write_forecasts(stored, str(tmp_path / "next"))
    coming = spark.read.parquet(str(tmp_path / "next")).toPandas()
    assert (coming.groupby("station_name").size() == 24).all()
    assert (coming.groupby("station_name").hour.min() - hourly.groupby("station_name").hour.max()[coming.station_name.unique()]).eq("1h").all()


def test_steady_rise_is_forecast_exactly_and_held_out_levels_do_not_matter(spark):
    levels = [("S", at(1) + dt.timedelta(hours=k), 1 + k / 100 if k < 96 else 50.0 + k, None) for k in range(120)]
    levels += [("short", at(1) + dt.timedelta(hours=k), 1.0, None) for k in range(47)]
    found = forecast.level_forecast(spark.createDataFrame(levels, READINGS_SCHEMA)).collect()
    assert {r.station_name for r in found} == {"S"} and len(found) == 24
    for r in found:
        hours = (r.hour - at(1)).total_seconds() / 3600
        assert math.isclose(r.forecast_level, 1 + hours / 100) and r.actual_level == 50 + hours


def test_daily_percentiles_equal_sorted_levels(spark, tmp_path):
    rng = np.random.default_rng(5)
    rows = [("S", dt.datetime(2024, 3, 1) + dt.timedelta(hours=int(h)), float(rng.integers(0, 40)), None) for h in rng.choice(24 * 70, 900, replace=False)]
    stored = spark.createDataFrame(rows + [("T", at(1), 2.0, None), ("T", at(2), NAN, None)], READINGS_SCHEMA)
    summaries.write_summaries(stored, str(tmp_path / "days"))
    table = spark.read.parquet(str(tmp_path / "days"))
    found = {(r.station_name, r.day): r for r in summaries.daily_level_percentiles(table).collect()}
    assert tuple(found.pop(("T", at(1).date())))[2:] == (0, 2.0, None, None, None, None)
    days = {r[1].date() for r in rows}
    assert set(found) == {("S", d) for d in days}
    for day in days:
        window = sorted(r[2] for r in rows if day - dt.timedelta(days=30) <= r[1].date() < day)
        last = max(r[1:3] for r in rows if r[1].date() == day)[1]
        r = found["S", day]
        assert (r.n_window, r.last_level) == (len(window), last)
        if window:
            assert math.isclose(r.percentile, 100 * sum(w <= last for w in window) / len(window), abs_tol=1e-6)
            rank = lambda tenths: window[-(-tenths * len(window) // 10) - 1]
            assert (r.low_level, r.median_level, r.high_level) == (rank(1), rank(5), rank(9))
    whole = summaries.level_quantiles(table, dt.date(2024, 3, 1), dt.date(2024, 12, 31)).where("station_name = 'S'").first()
    assert whole.n == 900 and whole.median_level == sorted(r[2] for r in rows)[449]


def test_readings_are_flagged_and_written_apart(spark, tmp_path):
    levels = [1.0, 1.1, 3.0, 1.2, 1.2, 2.0, 2.0, 4.0, 4.1]  # a spike at 2:00, jumps at 5:00 and 7:00
    rows = [("S", at(1, k), level, None) for k, level in enumerate(levels)]
    rows += [("S", at(1, 8), 9.0, None), ("S", at(1, 9), NAN, None), ("S", at(1, 10), 4.0, 0.1)]
    rows += [("stuck", at(1) + dt.timedelta(hours=3 * k), 7.0, None) for k in range(9)]
    rows += [("apart", at(1) + dt.timedelta(hours=3 * k + (k > 4)), 7.0, None) for k in range(9)]
    rows += [("calm", at(1), 1.0, None), ("calm", at(1, 1), 1.2, None), ("calm", at(1, 2), 1.3, None)]
    stations = spark.createDataFrame([("1", "calm", None, None, 60, True), ("2", "calm", None, None, 60, True), ("3", "S", None, None, 60, True)], STATIONS_SCHEMA)
    limits = spark.createDataFrame([("1", 0.1), ("2", 0.3), ("3", None)], "station_id string, max_rate_m_h double")
    found = checked_readings(spark.createDataFrame(rows, READINGS_SCHEMA), stations, limits)
    flags = {}
    for r in found.orderBy("observed_at").collect():
        flags.setdefault(r.station_name, []).append(r.flag)
    assert flags == {
        "S": ["good", "good", "spike", "good", "good", "jump", "good", "jump", "conflict", "no_level", "good"],
        "stuck": ["stuck"] * 9,
        "apart": ["good"] * 9,
        "calm": ["good", "jump", "good"],
    }
    write_checked(found, str(tmp_path / "good"), str(tmp_path / "flagged"))
    assert spark.read.parquet(str(tmp_path / "good")).count() + spark.read.parquet(str(tmp_path / "flagged")).count() == 32


def test_flags_look_across_days_and_deal_the_history_out_once(spark):
    rows = [("S", at(1, 6), 7.0, None), ("S", at(1, 23), 1.0, None)]
    rows += [("S", at(2, 0), 9.0, None), ("S", at(3, 0), 1.0, None)]  # one level a day
    rows += [("S", at(3, 1), 9.0, None), ("S", at(4, 1), NAN, None), ("S", at(5, 1), 9.0, 0.1), ("S", at(5, 2), 1.0, 0.1)]
    rows += [("long", at(1, 22) + dt.timedelta(hours=2 * k), 7.0 if 0 < k < 14 else 7.1, None) for k in range(16)]
    stations = spark.createDataFrame([("1", "S", None, None, 60, True)], STATIONS_SCHEMA)
    limits = spark.createDataFrame([("1", 0.1)], "station_id string, max_rate_m_h double")
    found = checked_readings(spark.createDataFrame(rows, READINGS_SCHEMA), stations, limits)
    flags = {}
    for r in found.orderBy("observed_at").collect():
        flags.setdefault(r.station_name, []).append(r.flag)
    assert flags == {
        "S": ["good", "spike", "spike", "spike", "good", "no_level", "good", "jump"],
        "long": ["good"] + ["stuck"] * 13 + ["good"] * 2,
    }
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\([^)]*observed_at", plan)


def test_storm_responses_deal_the_history_out_once(spark):
    """Every step on single readings stays where station and day were dealt out."""
    rows = [("A", dt.datetime(2024, 5, 1, hour), 1.0 + hour, 1.0 if hour == 3 else 0.0) for hour in range(6)]
    found = storm_level_response(spark.createDataFrame(rows, READINGS_SCHEMA))
    plan = found._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert not [line for line in shuffles if "observed_at" in line]
    assert [tuple(r)[1:] for r in found.collect()] == [(rows[3][1], rows[3][1], 1.0, 4.0, 6.0, rows[5][1])]
