"""Plan shape: the cell collection shuffles rows once and stays on the JVM."""

import re

from gaugeworks import jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cell_collection_plan(spark, small_tables):
    df = jobs.collect_readings_from_rows(spark, small_tables)
    plan = plan_text(df)
    assert "BatchEvalPython" not in plan and "MapInPandas" not in plan and "ArrowEvalPython" not in plan
    assert "SortAggregate" not in plan
    assert "BroadcastExchange" in plan and "stations.parquet" in plan


def test_scans_read_only_needed_columns(spark, small_tables):
    plan = jobs.daily_rain_totals(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<station_name:string,observed_at:timestamp_ntz,level_m:double,rain_mm:double>" in plan


def test_cells_are_dealt_out_once_to_every_task(spark, small_tables):
    # A number keeps adaptive execution from packing millions of well compressed rows into one task.
    plan = plan_text(jobs.bad_number_cells(spark, small_tables))
    assert plan.count("REPARTITION_BY_NUM") == 1 and "ENSURE_REQUIREMENTS" not in plan


def test_parsed_pages_are_dealt_out_to_every_task(spark, small_tables):
    plan = plan_text(jobs.station_failures(spark, small_tables))
    assert re.search(r"hashpartitioning\(poll_id#\d+, station_id#\d+, 8\), REPARTITION_BY_NUM", plan)


def test_load_summary_collects_its_batch_once(spark, small_tables):
    assert plan_text(jobs.load_summary(spark, small_tables)).count("MapInPandas") == 1


def test_failure_trend_counts_every_failure_once(spark, small_tables):
    from pyspark.sql import functions as F

    trend = jobs.failure_trend(spark, small_tables)
    failures = jobs.station_failures(spark, small_tables)
    assert trend.agg(F.sum("n_failed")).first()[0] == failures.count()


def test_page_bodies_of_many_files_are_parsed_where_they_are_read(spark, small_tables, tmp_path):
    from gaugeworks.plans.collect import parse_unit_pages
    from gaugeworks.sources.tables import EXPORT_PAGES_SCHEMA, read_export_pages

    landed = read_export_pages(spark, small_tables)
    wide = str(tmp_path / "pages")
    landed.repartition(64).write.parquet(wide)
    spark.conf.set("spark.sql.files.openCostInBytes", "64m")
    try:
        many = parse_unit_pages(spark.read.schema(EXPORT_PAGES_SCHEMA).parquet(wide))
        assert plan_text(many).count("Exchange") == 1 and plan_text(parse_unit_pages(landed)).count("Exchange") == 2
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_report_lists_expected_units_without_a_page(spark):
    """Runs, stations and outcomes are made up: only one of three expected units landed soundly."""
    import datetime as dt

    from gaugeworks.plans.report import poll_summary, run_report
    from gaugeworks.sources.tables import POLL_RUNS_SCHEMA, STATIONS_SCHEMA

    at = dt.datetime(2024, 5, 1)
    runs = spark.createDataFrame([("h", "A", "html", at.date(), at), ("c", "A", "csv", at.date(), at)], POLL_RUNS_SCHEMA)
    stations = [("1", "One ", None, "A", 60, True), ("2", "Two", None, None, 60, True), ("3", "Three", None, "A", 60, True), ("4", "Old", None, "A", 60, False), ("5", "Far", None, "B", 60, True)]
    outcomes = spark.createDataFrame([("h", "1", None, 7), ("h", "2", "bad_width", 0), ("h", "5", None, 9)], "poll_id string, station_id string, reason string, n_rows bigint")
    report = run_report(runs, spark.createDataFrame(stations, STATIONS_SCHEMA), outcomes)
    assert sorted(map(tuple, report.collect())) == [
        ("h", "1", "One ", "ok", None, 7),
        ("h", "2", "Two", "failed", "bad_width", 0),
        ("h", "3", "Three", "failed", "fetch", 0),
    ]
    assert [tuple(r) for r in poll_summary(runs, report).collect()] == [("h", 3, 1, 1, 0, 1, 0, 7)]
