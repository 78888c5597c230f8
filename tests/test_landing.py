"""Landed-page checks on pages built here (bodies are made up for the test)."""

import datetime as dt

from gaugeworks.operators.landing import split_landed_pages, validate_landed_pages, write_landed_split
from gaugeworks.sources.tables import EXPORT_PAGES_SCHEMA, POLL_RUNS_SCHEMA, STATIONS_SCHEMA

T0 = dt.datetime(2024, 5, 1, 6, 0)
T1 = dt.datetime(2024, 5, 1, 6, 5)
BODY = "<table><tr><td>1</td><td>01/05/2024 00:00:00</td><td>1.0</td></tr></table>"


def pages(spark):
    rows = [
        (1, "p1", "1", "level", 200, BODY, None, T0),
        (2, "p1", "1", "rain", 200, BODY, None, T0),
        (2, "p1", "1", "rain", 200, BODY, None, T0),  # landed twice
        (3, "p1", "1", "rain", 200, BODY, None, T1),  # a second rain page for the unit
        (4, "p9", "1", "level", 200, BODY, None, T0),  # unknown poll
        (5, "p1", "7", "level", 200, BODY, None, T0),  # unknown station
        (6, "p1", "1", "flow", 200, BODY, None, T0),  # bad metric
        (7, "p1", "2", "level", None, None, "timeout", T0),  # transport failure
    ]
    return spark.createDataFrame(rows, EXPORT_PAGES_SCHEMA)


def dims(spark):
    runs = spark.createDataFrame(
        [("p1", "c1", "html", dt.date(2024, 5, 1), T0), ("p2", "c1", "csv", dt.date(2024, 5, 1), T0)], POLL_RUNS_SCHEMA
    )
    stations = spark.createDataFrame(
        [("1", "A", "dam", "c1", 60, True), ("2", "B", "dam", "c1", 60, True)], STATIONS_SCHEMA
    )
    return runs, stations


def test_problems_and_first_reason(spark):
    runs, stations = dims(spark)
    got = {(r.page_id, r.problem, r.copies) for r in validate_landed_pages(pages(spark), runs, stations).collect()}
    assert got == {
        (2, "landed_twice", 2),
        (3, "unit_repeated", 1),
        (4, "unknown_poll", 1),
        (5, "unknown_station", 1),
        (6, "bad_metric", 1),
        (7, "transport_error", 1),
    }


def test_clean_and_quarantined_are_written_apart(spark, tmp_path):
    runs, stations = dims(spark)
    landed = pages(spark)
    problems = validate_landed_pages(landed, runs, stations)
    clean, quarantined = split_landed_pages(landed, problems)
    assert sorted(r.page_id for r in clean.collect()) == [1, 2]
    write_landed_split(landed, problems, str(tmp_path / "clean"), str(tmp_path / "quarantine"))
    assert spark.read.parquet(str(tmp_path / "clean")).count() == 2
    quarantined = spark.read.parquet(str(tmp_path / "quarantine")).select("page_id", "problem").collect()
    # The second copy of page 2 is quarantined, the first is clean.
    assert sorted(r.page_id for r in quarantined) == [2, 3, 4, 5, 6, 7]
