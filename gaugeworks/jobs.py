"""Ready-to-run jobs over a folder of landed tables.

Each function takes a ``SparkSession`` and the folder that holds the landed
Parquet tables (``stations``, ``poll_runs``, ``export_pages``,
``export_rows``, ``stored_readings``) and returns a lazy DataFrame; nothing
is collected.  They wire the fixed-schema readers to the operators and
plans, with the default parameters of each job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from gaugeworks.operators import audit, checks, diagnostics, drift, forecast, landing, leads, loading, series, stored, summaries
from gaugeworks.plans import backfill, collect, load, planning, report
from gaugeworks.sources import html_tables, tables


def collect_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings collected from the landed HTML pages, failed units dropped whole."""
    pages = tables.read_export_pages(spark, tables_dir)
    stations = tables.read_stations(spark, tables_dir)
    return collect.collect_pages(pages, stations).readings


def station_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units the page collection drops, with the first reason each fails."""
    pages = tables.read_export_pages(spark, tables_dir)
    stations = tables.read_stations(spark, tables_dir)
    return collect.collect_pages(pages, stations).failures


def collect_readings_from_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings collected from exports landed as cells, same rules as pages."""
    rows = tables.read_export_rows(spark, tables_dir)
    stations = tables.read_stations(spark, tables_dir)
    return collect.collect_rows(rows, stations).readings


# -- exports landed as cells ------------------------------------------------


def _cells(spark: SparkSession, tables_dir: str, thousands: str = ",", decimal: str = ".") -> DataFrame:
    """Landed cells, de-duplicated and cleaned, partitioned by unit."""
    return collect.prepare_rows(tables.read_export_rows(spark, tables_dir), thousands, decimal)


def dedupe_landed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed cells with the copies of a file read twice removed."""
    return series.dedupe_landed_rows(tables.read_export_rows(spark, tables_dir))


def normalize_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned cells with the default marks (',' thousands, '.' decimal)."""
    return _cells(spark, tables_dir)


def normalize_cells_decimal_comma(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned cells for feeds writing decimal commas ('.' thousands, ',' decimal)."""
    return _cells(spark, tables_dir, thousands=".", decimal=",")


def drop_incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned cells that have their code, time and value."""
    return series.drop_incomplete_rows(_cells(spark, tables_dir))


def align_level_rain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rain rows joined onto level rows by unit and exact time text."""
    return series.align_level_rain(series.drop_incomplete_rows(_cells(spark, tables_dir)))


def parse_observed_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct cleaned time text with its parsed wall-clock time."""
    return diagnostics.parse_observed_at(_cells(spark, tables_dir))


def drop_unparsed_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned rows whose time parses, with the parsed time."""
    return series.drop_unparsed_times(align_level_rain(spark, tables_dir))


def parse_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timed aligned rows with typed level and rain and a number check."""
    return series.parse_measures(drop_unparsed_times(spark, tables_dir))


def quarantine_failed_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the units that did not fail."""
    cells = _cells(spark, tables_dir)
    measured = series.parse_measures(
        series.drop_unparsed_times(series.align_level_rain(series.drop_incomplete_rows(cells)))
    )
    failures = series.first_reason(
        series.missing_metric_units(cells), series.bad_number_units(measured), order=collect.ROW_REASONS
    )
    return series.quarantine_failed_stations(measured, failures).drop("number_ok")


def attach_station_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each collected unit with the catalog name of its station."""
    units = tables.read_export_rows(spark, tables_dir).select(*series.UNIT).distinct()
    return series.attach_station_name(units, tables.read_stations(spark, tables_dir)).select(
        "poll_id", "station_id", "station_name"
    )


def project_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected cell readings in the stored shape, repeats kept."""
    return series.project_readings(collect_readings_from_rows(spark, tables_dir))


def time_text_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level rows that missed rain only because the texts were written differently."""
    return diagnostics.time_text_mismatches(_cells(spark, tables_dir))


def duplicate_time_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Times repeated within an export and the rows alignment makes of them."""
    return diagnostics.duplicate_time_fanout(_cells(spark, tables_dir))


def unmatched_rain_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rain rows alignment drops because no level row has their time text."""
    return diagnostics.unmatched_rain_rows(_cells(spark, tables_dir))


def bad_number_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Present values that are not numbers, and whether each fails its unit."""
    return diagnostics.bad_number_cells(_cells(spark, tables_dir))


def bad_time_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a present time text that does not parse."""
    return diagnostics.bad_time_cells(_cells(spark, tables_dir))


def late_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows timed before the window their run requested."""
    return diagnostics.late_rows_report(_cells(spark, tables_dir), tables.read_poll_runs(spark, tables_dir))


def decimal_mark_suspects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations whose level values look like decimal commas."""
    return diagnostics.decimal_mark_suspects(series.dedupe_landed_rows(tables.read_export_rows(spark, tables_dir)))


def insert_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell readings whose key the readings table does not hold yet, first write winning."""
    batch = collect_readings_from_rows(spark, tables_dir)
    return loading.insert_if_absent(batch, tables.read_stored_readings(spark, tables_dir))


def downcast_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell readings with per-unit opt-in narrowing to 32-bit floats."""
    batch = collect_readings_from_rows(spark, tables_dir)
    return series.downcast_measures(batch).select(
        "poll_id", "station_id", "level_row_no", "rain_row_no", "level_m", "rain_mm"
    )


# -- stored readings ----------------------------------------------------------


def dedupe_stored_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stored key, values kept when its rows agree."""
    return stored.dedupe_stored_readings(tables.read_stored_readings(spark, tables_dir))


def latest_reading_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most recent stored reading of each station name."""
    return stored.latest_reading_per_station(tables.read_stored_readings(spark, tables_dir))


def station_daily_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored times, times with rain and rows per station and day."""
    return stored.station_daily_coverage(tables.read_stored_readings(spark, tables_dir))


def daily_rain_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rain per station and day over agreed readings."""
    return stored.daily_rain_totals(tables.read_stored_readings(spark, tables_dir))


def daily_level_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest, highest, first and last level per station and day."""
    return stored.daily_level_range(tables.read_stored_readings(spark, tables_dir))


def hourly_level_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean level per station and clock hour."""
    return stored.hourly_level_means(tables.read_stored_readings(spark, tables_dir))


def station_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches with no stored reading for over twice the sampling interval."""
    return stored.station_gaps(tables.read_stored_readings(spark, tables_dir), tables.read_stations(spark, tables_dir))


def level_exceedance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 5/50/95 percent levels per station."""
    return stored.level_exceedance_quantiles(tables.read_stored_readings(spark, tables_dir))


def rain_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storm events per station separated by dry spells over an hour."""
    return stored.rain_events(tables.read_stored_readings(spark, tables_dir))


def stored_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, repeats, conflicts and missing rain per stored name."""
    return stored.stored_quality_report(tables.read_stored_readings(spark, tables_dir))


def stored_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored keys whose rows disagree, with the level spread."""
    return stored.stored_key_conflicts(tables.read_stored_readings(spark, tables_dir))


def orphan_stored_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored names missing from the catalog, with a likely match."""
    return stored.orphan_stored_names(
        tables.read_stored_readings(spark, tables_dir), tables.read_stations(spark, tables_dir)
    )


# -- exports landed as pages ----------------------------------------------------


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_export_pages(spark, tables_dir)


def usable_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed pages with status 200 and a non-empty body."""
    return collect.usable_responses(_pages(spark, tables_dir))


def require_both_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable pages of units whose level and rain pages are both usable."""
    return collect.require_both_metrics(_pages(spark, tables_dir))


def html_table_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data rows of each usable page's first visible table."""
    pages = _pages(spark, tables_dir)
    return html_tables.html_table_rows(pages.filter(html_tables.usable(F.col("status"), F.col("body"))))


def bind_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of three-wide tables with code, time and value named."""
    return collect.bind_columns(_pages(spark, tables_dir))


def validate_landed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed pages that cannot be trusted, with the first problem found."""
    return landing.validate_landed_pages(
        _pages(spark, tables_dir), tables.read_poll_runs(spark, tables_dir), tables.read_stations(spark, tables_dir)
    )


def run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status, reason and readings of every expected unit of every HTML poll."""
    outcomes = collect.page_outcomes(_pages(spark, tables_dir))
    return report.run_report(tables.read_poll_runs(spark, tables_dir), tables.read_stations(spark, tables_dir), outcomes)


def poll_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per HTML poll: expected units, collected, failed by reason, readings."""
    return report.poll_summary(tables.read_poll_runs(spark, tables_dir), run_report(spark, tables_dir))


# -- planning ---------------------------------------------------------------------

# Example export address; deployments pass their own template.
EXAMPLE_URL_TEMPLATE = (
    "https://exports.example.org/series/{station_id}/{metric_code}.html?from={date_from}&to={date_to}"
)


def station_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active stations to collect, validated, with their exact names."""
    return planning.station_catalog(tables.read_stations(spark, tables_dir))


def lookback_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's requested date range (one day back by default)."""
    return planning.lookback_window(tables.read_poll_runs(spark, tables_dir))


def request_plan(spark: SparkSession, tables_dir: str, url_template: str = EXAMPLE_URL_TEMPLATE) -> DataFrame:
    """One export request per run, polled station and metric."""
    return planning.request_plan(
        tables.read_poll_runs(spark, tables_dir), tables.read_stations(spark, tables_dir), url_template
    )


def stale_run_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs whose run date lags the day they started."""
    return planning.stale_run_windows(tables.read_poll_runs(spark, tables_dir))


# -- loading ------------------------------------------------------------------------


def union_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of both landing channels, every repeat kept."""
    return loading.union_batches(collect_readings(spark, tables_dir), collect_readings_from_rows(spark, tables_dir))


def store_new_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page readings the insert-only load adds to the readings table."""
    return loading.insert_if_absent(collect_readings(spark, tables_dir), tables.read_stored_readings(spark, tables_dir))


def load_all_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of both channels the insert-only load adds, earliest poll winning."""
    return loading.insert_if_absent(union_batches(spark, tables_dir), tables.read_stored_readings(spark, tables_dir))


def load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit of both channels: offered, added and skipped readings."""
    return load.load_summary(union_batches(spark, tables_dir), tables.read_stored_readings(spark, tables_dir))


def late_rain_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored keys without rain that a later poll delivered rain for."""
    return load.late_rain_gaps(union_batches(spark, tables_dir), tables.read_stored_readings(spark, tables_dir))


def revised_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose deliveries disagree, with the kept values."""
    return load.revised_readings(union_batches(spark, tables_dir))


def silent_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active stations that delivered nothing, with their last stored time."""
    return load.silent_stations(
        tables.read_stations(spark, tables_dir),
        union_batches(spark, tables_dir),
        tables.read_stored_readings(spark, tables_dir),
    )


# -- further reports --------------------------------------------------------------


def level_rate_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings whose level moves faster than 0.5 m/h since the previous one."""
    return stored.level_rate_alerts(tables.read_stored_readings(spark, tables_dir))


def failure_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed HTML units per station, reason and run date."""
    return report.failure_trend(tables.read_poll_runs(spark, tables_dir), station_failures(spark, tables_dir))


def rain_intensity_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak rain per station over sliding 1, 3 and 24 clock-hour windows."""
    return stored.rain_intensity_peaks(tables.read_stored_readings(spark, tables_dir))


def storm_level_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far and how fast each station's level rose after each storm."""
    return stored.storm_level_response(tables.read_stored_readings(spark, tables_dir))


def level_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-ahead level forecasts of each station's last 24 hours, beside what was measured."""
    return forecast.level_forecast(tables.read_stored_readings(spark, tables_dir))


def daily_level_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How low or high each station stood each day against the 30 days before."""
    return summaries.daily_level_percentiles(summaries.daily_level_summaries(tables.read_stored_readings(spark, tables_dir)))


def unexplained_stored_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings whose values no delivery of the same time explains."""
    return audit.unexplained_stored_readings(union_batches(spark, tables_dir), tables.read_stored_readings(spark, tables_dir))


def backfill_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of days to request again for each station, as their runs failed."""
    rows, stations = tables.read_export_rows(spark, tables_dir), tables.read_stations(spark, tables_dir)
    outcomes = collect.page_outcomes(_pages(spark, tables_dir))
    done = backfill.collected_units(outcomes, rows, collect.collect_rows(rows, stations).failures)
    return backfill.backfill_plan(tables.read_poll_runs(spark, tables_dir), stations, *done)


def level_rate_alerts_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings whose level moves faster than their own station's limit."""
    return checks.level_rate_alerts_per_station(
        tables.read_stored_readings(spark, tables_dir),
        tables.read_stations(spark, tables_dir),
        tables.read_station_limits(spark, tables_dir),
    )


def checked_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored time with a quality flag: conflicts, spikes, jumps, stuck sensors."""
    return checks.checked_readings(
        tables.read_stored_readings(spark, tables_dir),
        tables.read_stations(spark, tables_dir),
        tables.read_station_limits(spark, tables_dir),
    )


def sensor_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations whose level sensor has shifted or drifted, and since when."""
    return drift.sensor_drift(tables.read_stored_readings(spark, tables_dir), tables.read_stations(spark, tables_dir))


def leading_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each station, the one of its network whose level changes best announce its own."""
    return leads.leading_stations(tables.read_stored_readings(spark, tables_dir), tables.read_stations(spark, tables_dir))
