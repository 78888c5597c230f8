"""Fixed-schema readers for the landed tables.

Every table is read with an explicit schema, never inferred, so a file that
drifts fails loudly at read time instead of silently changing types.  Only
the columns a plan selects are read from Parquet (Catalyst prunes the rest).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STATIONS_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("site_kind", T.StringType()),
        T.StructField("collector", T.StringType()),
        T.StructField("sampling_minutes", T.IntegerType()),
        T.StructField("active", T.BooleanType()),
    ]
)

POLL_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("poll_id", T.StringType()),
        T.StructField("collector", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("started_at", T.TimestampType()),
    ]
)

EXPORT_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("poll_id", T.StringType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

EXPORT_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("poll_id", T.StringType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("station_code", T.StringType()),
        T.StructField("ts_text", T.StringType()),
        T.StructField("value_text", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("station_name", T.StringType()),
        T.StructField("observed_at", T.TimestampNTZType()),
        T.StructField("level_m", T.DoubleType()),
        T.StructField("rain_mm", T.DoubleType()),
    ]
)

STATION_LIMITS_SCHEMA = T.StructType([T.StructField("station_id", T.StringType()), T.StructField("max_rate_m_h", T.DoubleType())])

SCHEMAS = {
    "stations": STATIONS_SCHEMA,
    "poll_runs": POLL_RUNS_SCHEMA,
    "export_pages": EXPORT_PAGES_SCHEMA,
    "export_rows": EXPORT_ROWS_SCHEMA,
    "stored_readings": READINGS_SCHEMA,
    "station_limits": STATION_LIMITS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of landed Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stations")


def read_poll_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "poll_runs")


def read_export_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_pages")


def read_export_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_rows")


def read_stored_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_readings")


def read_station_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "station_limits")
