"""Zone-free helpers for wall-clock (TIMESTAMP_NTZ) readings.

Readings carry local wall-clock times with no zone.  Spark's
``date_trunc`` returns a zoned timestamp and ``timestamp_diff`` counts
elapsed time in the session zone, so both would shift across a
daylight-saving change; these helpers work on the wall-clock fields and on
NTZ subtraction, which never consult the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of(ts: Column) -> Column:
    """Calendar date of a wall-clock time."""
    return F.to_date(ts)


def hour_of(ts: Column) -> Column:
    """Wall-clock time truncated to the hour, still TIMESTAMP_NTZ."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def seconds_between(earlier: Column, later: Column) -> Column:
    """Wall-clock seconds from ``earlier`` to ``later`` as a double."""
    d = later - earlier
    return (
        F.extract(F.lit("DAY"), d) * 86400
        + F.extract(F.lit("HOUR"), d) * 3600
        + F.extract(F.lit("MINUTE"), d) * 60
        + F.extract(F.lit("SECOND"), d)
    ).cast("double")
