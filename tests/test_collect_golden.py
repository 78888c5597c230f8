"""Golden alignment case and insert-only load cases on rows built here.

Station names, codes and values are made up for the test.
"""

import datetime as dt

import pytest
from gaugeworks.plans.collect import collect_rows
from gaugeworks.sources.tables import EXPORT_ROWS_SCHEMA, STATIONS_SCHEMA

P = "p1"
T0 = dt.datetime(2024, 2, 1, 0, 0)


def cells(spark, rows):
    landed = [(P, sid, m, i, code, ts, val, T0) for i, (sid, m, code, ts, val) in enumerate(rows)]
    return spark.createDataFrame(landed, EXPORT_ROWS_SCHEMA)


GOLDEN = [
    ("1", "level", "A", "01/02/2024 00:00:00", "10.50"),
    ("1", "level", "A", "01/02/2024 01:00:00", "10.75"),
    ("1", "level", "A", "01/02/2024 02:00:00", ""),
    ("1", "level", "A", "31/02/2024 03:00:00", "11.00"),
    ("1", "level", "A", "01/02/2024 04:00:00", "11.25"),
    ("1", "level", "A", "01/02/2024 05:00:00", "11.50"),
    ("1", "level", "A", "1/2/2024 6:00:00", "11.75"),
    ("1", "level", "", "01/02/2024 07:00:00", "12.00"),
    ("1", "rain", "B", "01/02/2024 00:00:00", "0.00"),
    ("1", "rain", "B", "01/02/2024 02:00:00", "1.00"),
    ("1", "rain", "B", "01/02/2024 04:00:00", "2.00"),
    ("1", "rain", "B", "01/02/2024 04:00:00", "2.50"),
    ("1", "rain", "B", "01/02/2024 05:00:00", ""),
    ("1", "rain", "B", "01/02/2024 06:00:00", "3.00"),
    ("1", "rain", "B", "01/02/2024 08:00:00", "x"),
    ("2", "level", "C", "01/02/2024 00:00:00", "5.00"),
    ("2", "rain", "C", "01/02/2024 00:00:00", "9.00"),
]


@pytest.fixture
def stations(spark):
    return spark.createDataFrame(
        [("1", "Represa São Luís", "dam", None, 60, True), ("2", "Açude Norte", "dam", None, 60, True)], STATIONS_SCHEMA
    )


def readings_of(df):
    return sorted(
        (r.station_id, r.observed_at, r.level_m, r.rain_mm) for r in df.collect()
    )


def at(hour):
    return dt.datetime(2024, 2, 1, hour)


EXPECTED = [
    ("1", at(0), 10.5, 0.0),
    ("1", at(1), 10.75, None),
    ("1", at(4), 11.25, 2.0),
    ("1", at(4), 11.25, 2.5),
    ("1", at(5), 11.5, None),
    ("1", at(6), 11.75, None),
    ("2", at(0), 5.0, 9.0),
]


def test_golden_alignment(spark, stations):
    collected = collect_rows(cells(spark, GOLDEN), stations)
    got = sorted(readings_of(collected.readings), key=lambda r: (r[0], r[1], r[3] if r[3] is not None else -1))
    want = sorted(EXPECTED, key=lambda r: (r[0], r[1], r[3] if r[3] is not None else -1))
    assert got == want
    assert collected.failures.count() == 0


def test_repeated_rows_count_once(spark, stations):
    doubled = cells(spark, GOLDEN).unionByName(cells(spark, GOLDEN))
    assert collect_rows(doubled, stations).readings.count() == len(EXPECTED)


def test_bad_number_fails_only_its_unit(spark, stations):
    broken = GOLDEN + [("2", "level", "C", "01/02/2024 01:00:00", "erro")]
    collected = collect_rows(cells(spark, broken), stations)
    assert {r.station_id for r in collected.readings.collect()} == {"1"}
    assert [(r.station_id, r.reason) for r in collected.failures.collect()] == [("2", "bad_number")]


def test_missing_rain_export_fails_with_fetch(spark, stations):
    only_level = [r for r in GOLDEN if not (r[0] == "2" and r[1] == "rain")]
    collected = collect_rows(cells(spark, only_level), stations)
    assert [(r.station_id, r.reason) for r in collected.failures.collect()] == [("2", "fetch")]
