"""HTML export pages to table rows, on executors.

``parse_pages`` runs :func:`gaugeworks.sources.html_parse.first_table` over
page bodies in Arrow batches (``mapInPandas``): a narrow, per-partition step
with no shuffle, so it scales with the number of executors.  Each page gives
either its data rows, or a single marker row (``row_no`` null) that still
carries the page's table width -- null when the page has no usable table --
so page-level checks need no second pass over the bodies.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeworks.sources.html_parse import first_table

#: Pages whose rows are held as Python lists at a time.
PAGES_AT_ONCE = 200

PARSED_FIELDS = [
    T.StructField("row_no", T.LongType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
]


def usable(status: Column, body: Column) -> Column:
    """A landed response can be read: status exactly 200 and a non-empty body."""
    return F.coalesce((status == 200) & body.isNotNull() & (F.length(body) > 0), F.lit(False))


def spread_for_parsing(pages: DataFrame, partitions: int | None = None) -> DataFrame:
    """Pages in enough tasks for parsing, which is CPU work in Python workers.

    Many pages are parsed where they are read.  Only a small landing, whose
    few files would keep most cores idle, is dealt out first.  ``partitions``
    deals the pages out to that many tasks in any case.  ``pages`` should be a
    plain read of landed pages: counting its tasks runs any shuffle in it.
    """
    wanted = partitions or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cores = pages.sparkSession.sparkContext.defaultParallelism
    if partitions is None and pages.rdd.getNumPartitions() >= min(wanted, cores):
        return pages
    return pages.repartition(wanted)


def _parse_frame(batch: pd.DataFrame, keep: list[str], only_if: str | None) -> pd.DataFrame:
    take: list[int] = []
    row_nos: list[int | None] = []
    widths: list[int | None] = []
    cells: list[list[str | None] | None] = []
    flags = batch[only_if] if only_if else [True] * len(batch)
    for pos, (body, wanted) in enumerate(zip(batch["body"], flags)):
        table = first_table(body) if wanted and isinstance(body, str) and body else None
        if table is None or not table.data:
            take.append(pos)
            row_nos.append(None)
            widths.append(None if table is None else table.width)
            cells.append(None)
            continue
        for i, row in enumerate(table.data):
            take.append(pos)
            row_nos.append(i)
            widths.append(table.width)
            cells.append(row)
    out = batch[keep].iloc[take].reset_index(drop=True)
    out["row_no"] = pd.Series(row_nos, dtype="Int64")
    out["width"] = pd.Series(widths, dtype="Int32")
    out["cells"] = pd.Series(cells, dtype="object")
    return out


def _parse_batches(batches: Iterator[pd.DataFrame], keep: list[str], only_if: str | None) -> Iterator[pd.DataFrame]:
    """The parsed rows of a few pages at a time, as a page gives many more cells than it has columns."""
    for batch in batches:
        for at in range(0, len(batch), PAGES_AT_ONCE):
            yield _parse_frame(batch.iloc[at : at + PAGES_AT_ONCE], keep, only_if)


def parse_pages(pages: DataFrame, keep: list[str] | None = None, only_if: str | None = None) -> DataFrame:
    """Parse page bodies into ``keep + [row_no, width, cells]`` rows.

    ``keep`` (default ``["page_id"]``) are page columns copied onto every row
    of that page.  A page without data rows yields one row with null
    ``row_no`` and ``cells``; its ``width`` is null when no table was found.
    When ``only_if`` names a boolean column, pages where it is false are not
    parsed and give just that marker row.
    """
    keep = keep or ["page_id"]
    schema = T.StructType([pages.schema[c] for c in keep] + PARSED_FIELDS)
    extra = [only_if] if only_if and only_if not in keep else []

    return pages.select(*dict.fromkeys(keep + extra + ["body"])).mapInPandas(lambda b: _parse_batches(b, keep, only_if), schema)


def html_table_rows(usable_pages: DataFrame) -> DataFrame:
    """Data rows of each page's first visible table: ``page_id, row_no, cells``.

    Pages with no such table, or only header rows, give no rows.  Copies of a
    page (same ``page_id``) parse to the same rows and are kept once; the
    de-duplication runs on the parsed rows rather than on the page bodies.
    """
    return (
        parse_pages(spread_for_parsing(usable_pages))
        .filter(F.col("row_no").isNotNull())
        .select("page_id", "row_no", "cells")
        .distinct()
    )
