"""Collection, loading and snapshots on small pages that are made up for the test."""

import datetime as dt
import struct
from gaugeworks.operators.series import downcast_measures
from gaugeworks.operators.stored import rewrite_readings_table
from gaugeworks.plans import collect
from gaugeworks.plans.collect import collect_pages, page_outcomes
from gaugeworks.sources.fetch import export_scan, land_responses
from gaugeworks.sources.tables import EXPORT_PAGES_SCHEMA, READINGS_SCHEMA, STATIONS_SCHEMA

AT = dt.datetime(2024, 5, 1)


def page(*rows):
    body = "".join("<tr>" + "".join(f"<td>{c}" for c in row) for row in rows)
    return f"<table><tr><th>code<th>time<th>value{body}</table>"


def landed(spark):
    good, rain = page(("1", "1/5/2024 0:00:00", "2.5")), page(("P1", "1/5/2024 0:00:00", "0.4"))
    pages = {
        "1": [("level", 200, good), ("rain", 200, rain), ("level", 200, page(("1", "1/5/2024 0:00:00", "9")))],
        "2": [("level", 200, good), ("rain", 500, rain)],
        "3": [("level", 200, "<p>none</p>"), ("rain", 200, rain)],
        "4": [("level", 200, page(("1", "2"))[:-8].replace("<th>value", "") + "</table>"), ("rain", 200, rain)],
        "5": [("level", 200, page(("1", "1/5/2024 0:00:00", "error"))), ("rain", 200, rain)],
        "6": [("level", 200, page()), ("rain", 200, page(("", "", "")))],
    }
    rows = [(m, s, b, station) for station, own in pages.items() for m, s, b in own]
    rows = [(k, "p", station, m, s, b, None, AT) for k, (m, s, b, station) in enumerate(rows)]
    return spark.createDataFrame(rows + rows[:1], EXPORT_PAGES_SCHEMA)


def test_every_unit_has_its_outcome(spark):
    found = {r.station_id: (r.reason, r.n_rows) for r in page_outcomes(landed(spark)).collect()}
    # The header row alone leaves a table that still counts, without readings.
    assert {k: found[k] for k in "12345"} == {"1": (None, 1), "2": ("fetch", 0), "3": ("no_table", 0), "4": ("bad_width", 0), "5": ("bad_number", 0)}
    assert found["6"] == (None, 0)


def test_first_page_of_a_metric_counts_and_pages_are_parsed_once(spark):
    stations = spark.createDataFrame([("1", "One", None, None, 60, True)], STATIONS_SCHEMA)
    collected = collect_pages(landed(spark), stations)
    assert [(r.level_m, r.rain_mm) for r in collected.readings.collect()] == [(2.5, 0.4)]
    for df in (collected.readings, collected.failures, page_outcomes(landed(spark))):
        assert df._jdf.queryExecution().optimizedPlan().toString().count("MapInPandas") == 1


def test_odd_page_leaves_other_units_alone(spark):
    """The markup of one page is broken on purpose."""
    odd = page(("1", "1/5/2024 0:00:00", "7")).replace("<td>", f'<td rowspan="\u00b2" colspan="{"9" * 5000}" title="&#{"9" * 5000};">')
    rows = [(k, "p", str(k // 2), ("level", "rain")[k % 2], 200, odd if k == 0 else page(("1", "1/5/2024 0:00:00", "3")), None, AT) for k in range(4)]
    stations = spark.createDataFrame([(s, s, None, None, 60, True) for s in "01"], STATIONS_SCHEMA)
    collected = collect_pages(spark.createDataFrame(rows, EXPORT_PAGES_SCHEMA), stations)
    assert [(r.station_id, r.level_m) for r in collected.readings.collect()] == [("1", 3.0)]
    assert [tuple(r) for r in collected.failures.collect()] == [("p", "0", "bad_width")]


def test_second_rewrite_keeps_conflict_flags(spark, tmp_path):
    rows = [("A", AT, 1.0, None), ("A", AT, 2.0, None), ("B", AT, 3.0, 1.0)]
    spark.createDataFrame(rows, READINGS_SCHEMA).write.parquet(str(tmp_path / "old"))
    spark.catalog.createTable("readings_to_rewrite", path=str(tmp_path / "old"), source="parquet")
    try:
        for k in range(2):
            found = rewrite_readings_table(spark, "readings_to_rewrite", str(tmp_path / f"new{k}")).collect()
            assert sorted((r.station_name, r.level_m, r.conflict) for r in found) == [("A", None, True), ("B", 3.0, False)]
    finally:
        spark.sql("DROP TABLE readings_to_rewrite")


BATCH = "station_name string, observed_at timestamp_ntz, level_m double, rain_mm double, poll_id string, station_id string, level_row_no bigint, rain_row_no bigint"


def test_every_request_gives_one_answer(spark, tmp_path):
    """Addresses and answers are made up; no connection is opened."""
    answers = {"a": (200, "page", None), "b": (500, "broken", None), "c": (None, None, "timed out")}

    def transport(url):
        return answers[url]

    requests = spark.createDataFrame([(k, url) for k, url in enumerate("abcd")], "n int, url string")
    landed = land_responses(export_scan(requests, transport, partitions=2), str(tmp_path / "landed"))
    found = {r.url: (r.status, r.body, r.error) for r in landed.collect()}
    assert found.pop("d") == (None, None, "KeyError: 'd'") and found == answers
    assert landed.where("fetched_at is null").count() == 0
