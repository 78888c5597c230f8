"""Which station announces another's level; names and levels are made up for the test."""

import datetime as dt

import numpy as np
import pytest

import compare
from gaugeworks.operators import leads
from gaugeworks.operators.leads import leading_stations
from gaugeworks.operators.leads_sql import LEADING_STATIONS_SQL
from gaugeworks.sources.tables import READINGS_SCHEMA, STATIONS_SCHEMA

START = dt.datetime(2024, 5, 1)


def series(name, changes, first=0):
    levels = 10 + np.cumsum(changes)
    return [(name, START + dt.timedelta(hours=first + k), float(v), None) for k, v in enumerate(levels)]


def network(spark, members):
    rows = [(str(k), name, "dam", collector, 60, True) for k, (name, collector) in enumerate(members)]
    return spark.createDataFrame(rows, STATIONS_SCHEMA)


@pytest.mark.parametrize("block_stations", [1, 32])
def test_upstream_station_leads_by_the_travel_time(spark, monkeypatch, block_stations):
    monkeypatch.setattr(leads, "BLOCK_STATIONS", block_stations)
    rng = np.random.default_rng(1)
    wave = rng.normal(size=300)
    noise = lambda: rng.normal(size=300) / 10
    readings = [
        *series("upper", wave),
        *series("copy", wave),  # as good as upper: the first name wins
        *series("lower", np.roll(wave, 5) + noise()),
        *series("late", np.roll(wave, 30) + noise()),  # 25 hours behind lower
        *series("elsewhere", np.roll(wave, 4)),
        *series("still", np.full(300, 0.0)),
        *series("short", np.roll(wave, 1)[:100]),  # 99 changes
        *series("alone", wave),
    ]
    members = [(n, "a") for n in ("upper", "copy", "lower", "late", "still", "short")] + [("elsewhere", "b"), ("alone", None), ("lower", "c"), ("never", "a")]
    found = {r.station_name: r for r in leading_stations(spark.createDataFrame(readings, READINGS_SCHEMA), network(spark, members)).collect()}
    assert set(found) == {"upper", "copy", "lower", "late"}
    lower = found["lower"]
    assert (lower.lead_name, lower.lag_hours, lower.n_hours) == ("copy", 5, 294) and lower.correlation > 0.98
    assert found["late"].correlation < 0.5 and found["upper"].correlation < 0.5


def test_gaps_and_missing_levels_do_not_count_as_changes(spark):
    rng = np.random.default_rng(2)
    wave = rng.normal(size=260)
    upper = series("upper", wave)
    lower = series("lower", wave, first=2)
    lower[50] = (*lower[50][:2], float("nan"), None)
    del lower[100:110]
    found = leading_stations(spark.createDataFrame(upper + lower + lower[:3], READINGS_SCHEMA), network(spark, [("upper", "a"), ("lower", "a")])).collect()
    lower = next(r for r in found if r.station_name == "lower")
    # 259 changes, without two at the missing level and eleven at the gap
    assert tuple(lower) == ("lower", "upper", 2, 1.0, 259 - 2 - 11)


def test_empty_tables_give_no_leads(spark):
    empty = spark.createDataFrame([], READINGS_SCHEMA)
    assert leading_stations(empty, network(spark, [("a", "a"), ("b", "a")])).count() == 0
    assert leading_stations(empty, spark.createDataFrame([], STATIONS_SCHEMA)).count() == 0


def test_leads_equal_those_of_comparing_every_hour(spark, small_tables):
    duck = compare.duck_connection(small_tables)
    duck.execute("CREATE TEMP TABLE few AS SELECT * FROM stations WHERE collector IS NOT NULL ORDER BY md5(station_id) LIMIT 24")
    stored = spark.read.schema(READINGS_SCHEMA).parquet(f"{small_tables}/stored_readings.parquet")
    few = spark.createDataFrame([list(r) for r in duck.sql("SELECT * FROM few").fetchall()], STATIONS_SCHEMA)
    found = leading_stations(stored, few)
    assert found.count() > 5
    assert compare.diff(found, duck, LEADING_STATIONS_SQL.replace("FROM stations", "FROM few").replace("JOIN stations", "JOIN few")) is None
