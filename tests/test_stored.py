"""Stored-history reports on rows built here, and quantiles against a brute-force sort.

Station names and values are made up for the test.
"""

import datetime as dt
import math

import compare
from gaugeworks import jobs
from gaugeworks.operators.stored import level_rate_alerts, rain_events, station_gaps
from gaugeworks.operators.stored_sql import DEDUPE_STORED_READINGS_SQL
from gaugeworks.sources.tables import READINGS_SCHEMA, STATIONS_SCHEMA


def ts(day, hour, minute=0):
    return dt.datetime(2024, 5, day, hour, minute)


def test_rain_events_cross_midnight_and_gap_boundary(spark):
    rows = [
        ("S", ts(1, 23, 30), 1.0, 0.5),
        ("S", ts(1, 23, 45), 1.0, 0.0),  # dry: neither joins nor splits
        ("S", ts(2, 0, 30), 1.0, 1.0),  # exactly 60 minutes later: same event
        ("S", ts(2, 1, 31), 1.0, 2.0),  # 61 minutes later: a new event
        ("S", ts(2, 1, 31), 1.0, 2.0),  # repeated row
        ("T", ts(2, 0, 0), 1.0, float("nan")),
        ("T", ts(2, 0, 10), 1.0, 3.0),
    ]
    got = sorted(
        (r.station_name, r.event_start, r.event_end, r.rain_total, r.n_rainy)
        for r in rain_events(spark.createDataFrame(rows, READINGS_SCHEMA)).collect()
    )
    assert got == [
        ("S", ts(1, 23, 30), ts(2, 0, 30), 1.5, 2),
        ("S", ts(2, 1, 31), ts(2, 1, 31), 2.0, 1),
        ("T", ts(2, 0, 10), ts(2, 0, 10), 3.0, 1),
    ]


def test_station_gaps_across_days(spark):
    stored = spark.createDataFrame(
        [("S", ts(1, 22), 1.0, None), ("S", ts(1, 23), 1.0, None), ("S", ts(2, 2), 1.0, None), ("F", ts(1, 0), 1.0, None), ("F", ts(1, 0, 16), 1.0, None)],
        READINGS_SCHEMA,
    )
    stations = spark.createDataFrame([("1", "F", None, None, 5, True)], STATIONS_SCHEMA)
    got = sorted((r.station_name, r.gap_start, r.gap_end, r.missing) for r in station_gaps(stored, stations).collect())
    assert got == [("F", ts(1, 0), ts(1, 0, 16), 2), ("S", ts(1, 23), ts(2, 2), 2)]


def test_level_rate_alerts_within_and_across_days(spark):
    levels = [(ts(1, 22), 1.0), (ts(1, 23), 1.5), (ts(2, 1), 3.5), (ts(2, 1, 30), 3.2), (ts(2, 2), 4.0), (ts(2, 2), 4.5), (ts(2, 2, 30), 3.6)]
    stored = spark.createDataFrame([("S", at, level, None) for at, level in levels] + [("T", ts(2, 0), 9.0, None)], READINGS_SCHEMA)
    got = sorted((r.prev_at, r.observed_at, r.prev_level, r.level_m, round(r.rate_m_per_h, 6)) for r in level_rate_alerts(stored).collect())
    # Exactly 0.5 m/h is no alert, and the time with two levels is passed over.
    assert got == [(ts(1, 23), ts(2, 1), 1.5, 3.5, 1.0), (ts(2, 1), ts(2, 1, 30), 3.5, 3.2, -0.6)]


def test_exceedance_quantiles_within_rank_band(spark, small_tables):
    got = {r.station_name: r for r in jobs.level_exceedance_quantiles(spark, small_tables).collect()}
    con = compare.duck_connection(small_tables)
    levels: dict[str, list[float]] = {}
    for name, level in con.sql(
        "SELECT station_name, level_m FROM (" + DEDUPE_STORED_READINGS_SQL + ") WHERE NOT conflict"
    ).fetchall():
        levels.setdefault(name, []).append(level)
    assert set(got) == set(levels)
    for name, values in levels.items():
        values.sort()
        n = len(values)
        row = got[name]
        assert row.n_times == n
        assert row.level_q05 <= row.level_q50 <= row.level_q95
        for q, value in ((0.05, row.level_q05), (0.5, row.level_q50), (0.95, row.level_q95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert any(abs(rank - target) <= 0.01 * n for rank in ranks), (name, q)


def test_rewrite_readings_table_points_at_deduplicated_rows(spark, tmp_path):
    from gaugeworks.operators.stored import rewrite_readings_table

    rows = [
        ("S", ts(1, 0), 1.0, None),
        ("S", ts(1, 0), 1.0, float("nan")),
        ("S", ts(1, 1), 2.0, 0.5),
        ("S", ts(1, 1), 2.0, 0.5),
        ("S", ts(1, 2), 3.0, None),
        ("S", ts(1, 2), 3.5, None),
    ]
    old = str(tmp_path / "old")
    spark.createDataFrame(rows, READINGS_SCHEMA).write.parquet(old)
    spark.catalog.createTable("readings_under_test", path=old, source="parquet")
    try:
        got = rewrite_readings_table(spark, "readings_under_test", str(tmp_path / "new"))
        assert sorted((r.observed_at, r.level_m, r.rain_mm, r.conflict, r.n_rows) for r in got.collect()) == [
            (ts(1, 0), 1.0, None, False, 2),
            (ts(1, 1), 2.0, 0.5, False, 2),
            (ts(1, 2), None, None, True, 2),
        ]
        assert spark.read.parquet(old).count() == 6
    finally:
        spark.sql("DROP TABLE IF EXISTS readings_under_test")
