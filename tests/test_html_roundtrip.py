"""Pages rendered from cell exports collect to the same readings as the cells."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from gaugeworks.plans.collect import collect_pages, collect_rows
from gaugeworks.sources.tables import read_export_rows, read_stations


def escape(c):
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(c, "&", "&amp;"), "<", "&lt;"), ">", "&gt;")


def render_pages(rows):
    """One HTML page per unit and metric, rows in row_no order, nulls as empty cells."""

    def cell(c):
        return F.concat(F.lit("<td>"), F.coalesce(escape(F.col(c)), F.lit("")), F.lit("</td>"))

    line = F.concat(F.lit("<tr>"), cell("station_code"), cell("ts_text"), cell("value_text"), F.lit("</tr>"))
    deduped = rows.dropDuplicates(["poll_id", "station_id", "metric", "row_no"])
    ordered = deduped.withColumn("line", line)
    pages = ordered.groupBy("poll_id", "station_id", "metric").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("row_no", "line"))), lambda s: s["line"]), "\n").alias("lines")
    )
    body = F.concat(F.lit("<table><tr><th>code</th><th>time</th><th>value</th></tr>\n"), F.col("lines"), F.lit("</table>"))
    page_id = F.row_number().over(Window.orderBy("poll_id", "station_id", "metric")).cast("bigint")
    return pages.select(
        page_id.alias("page_id"), "poll_id", "station_id", "metric", F.lit(200).alias("status"), body.alias("body"),
        F.lit(None).cast("string").alias("error"), F.current_timestamp().alias("fetched_at"),
    )


def test_pages_and_cells_agree(spark, small_tables):
    rows = read_export_rows(spark, small_tables)
    stations = read_stations(spark, small_tables)
    cols = ["station_name", "observed_at", "level_m", "rain_mm", "poll_id", "station_id"]
    from_rows = collect_rows(rows, stations).readings.select(*cols)
    from_pages = collect_pages(render_pages(rows), stations).readings.select(*cols)
    assert from_rows.count() > 0
    assert from_rows.exceptAll(from_pages).count() == 0
    assert from_pages.exceptAll(from_rows).count() == 0
