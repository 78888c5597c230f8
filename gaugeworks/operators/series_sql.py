"""Equivalent SQL (DuckDB dialect) for the cell-channel operators.

These statements restate, in plain SQL over the landed tables registered as
views (``export_rows``, ``stations``, ``poll_runs``, ``stored_readings``),
what the DataFrame operators in :mod:`gaugeworks.operators.series`,
:mod:`gaugeworks.operators.diagnostics` and :mod:`gaugeworks.plans.collect`
compute.  The test suite runs both and compares the results.
"""

from __future__ import annotations

from gaugeworks.functions.cells import DAY_FIRST_PATTERN, MISSING_TOKENS, NUMBER_PATTERN

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_WS = r"[\s\x0B\x{A0}]"
_NUMBER = NUMBER_PATTERN.strip("^$")
_DAY_FIRST = DAY_FIRST_PATTERN.strip("^$")


def _squeeze(col: str) -> str:
    return f"regexp_replace(regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g'), '{_WS}+', ' ', 'g')"


def _parse_time(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '{_DAY_FIRST}') THEN try_strptime({col}, '%d/%m/%Y %H:%M:%S') END"


def _is_number(col: str) -> str:
    return f"regexp_full_match({col}, '{_NUMBER}')"


def _number(col: str) -> str:
    return f"CASE WHEN {_is_number(col)} THEN CAST({col} AS DOUBLE) END"


def cells_chain(thousands: str = ",", decimal: str = ".") -> str:
    """CTEs from landed cells to readings, one named step per operator."""
    marks = "0-9\\-" + ("\\." if thousands == "." else thousands) + ("\\." if decimal == "." else decimal)
    return f"""
landed AS (
  SELECT DISTINCT ON (poll_id, station_id, metric, row_no)
         poll_id, station_id, metric, row_no, station_code, ts_text, value_text
  FROM export_rows
),
squeezed AS (
  SELECT poll_id, station_id, metric, row_no,
         {_squeeze('station_code')} AS station_code,
         {_squeeze('ts_text')} AS ts_text,
         {_squeeze('value_text')} AS value_text
  FROM landed
),
cleaned AS (
  SELECT poll_id, station_id, metric, row_no,
         CASE WHEN station_code IN ({_TOKENS}) THEN NULL ELSE station_code END AS station_code,
         CASE WHEN ts_text IN ({_TOKENS}) THEN NULL ELSE ts_text END AS ts_text,
         CASE WHEN value_text IN ({_TOKENS}) THEN NULL
              WHEN regexp_full_match(value_text, '[{marks}]+') THEN translate(value_text, '{decimal}{thousands}', '.')
              ELSE value_text END AS value_text
  FROM squeezed
),
complete AS (
  SELECT * FROM cleaned
  WHERE station_code IS NOT NULL AND ts_text IS NOT NULL AND value_text IS NOT NULL
),
aligned AS (
  SELECT l.poll_id, l.station_id, l.ts_text, l.value_text AS level_text, r.value_text AS rain_text,
         l.row_no AS level_row_no, r.row_no AS rain_row_no
  FROM complete l
  LEFT JOIN complete r
    ON r.metric = 'rain' AND r.poll_id = l.poll_id AND r.station_id = l.station_id AND r.ts_text = l.ts_text
  WHERE l.metric = 'level'
),
timed AS (
  SELECT poll_id, station_id, {_parse_time('ts_text')} AS observed_at, level_text, rain_text, level_row_no, rain_row_no
  FROM aligned
  WHERE {_parse_time('ts_text')} IS NOT NULL
),
measured AS (
  SELECT poll_id, station_id, observed_at,
         {_number('level_text')} AS level_m,
         {_number('rain_text')} AS rain_mm,
         coalesce({_is_number('level_text')}, false) AND (rain_text IS NULL OR coalesce({_is_number('rain_text')}, false)) AS number_ok,
         level_row_no, rain_row_no
  FROM timed
),
failed AS (
  SELECT poll_id, station_id, arg_min(reason, reason <> 'fetch') AS reason FROM (
    SELECT poll_id, station_id, 'fetch' AS reason FROM landed GROUP BY poll_id, station_id
    HAVING NOT (bool_or(metric = 'level') AND bool_or(metric = 'rain'))
    UNION ALL
    SELECT poll_id, station_id, 'bad_number' AS reason FROM measured WHERE NOT number_ok
  ) GROUP BY poll_id, station_id
),
kept AS (
  SELECT m.* FROM measured m
  WHERE NOT EXISTS (SELECT 1 FROM failed f WHERE f.poll_id = m.poll_id AND f.station_id = m.station_id)
),
readings AS (
  SELECT s.station_name, k.observed_at, k.level_m, k.rain_mm, k.poll_id, k.station_id, k.level_row_no, k.rain_row_no
  FROM kept k JOIN stations s ON s.station_id = k.station_id
)"""


def with_cells(select: str, thousands: str = ",", decimal: str = ".", extra: str = "") -> str:
    """A full statement: the cell chain, optional extra CTEs, then ``select``."""
    more = f",\n{extra}" if extra else ""
    return "WITH " + cells_chain(thousands, decimal) + more + "\n" + select


NORMALIZE_CELLS_SQL = with_cells(
    "SELECT poll_id, station_id, metric, row_no, station_code, ts_text, value_text FROM cleaned"
)
NORMALIZE_CELLS_DECIMAL_COMMA_SQL = with_cells(
    "SELECT poll_id, station_id, metric, row_no, station_code, ts_text, value_text FROM cleaned",
    thousands=".",
    decimal=",",
)
DROP_INCOMPLETE_ROWS_SQL = with_cells(
    "SELECT poll_id, station_id, metric, row_no, station_code, ts_text, value_text FROM complete"
)
ALIGN_LEVEL_RAIN_SQL = with_cells("SELECT * FROM aligned")
PARSE_OBSERVED_AT_SQL = with_cells(
    f"SELECT ts_text, {_parse_time('ts_text')} AS observed_at FROM (SELECT DISTINCT ts_text FROM cleaned WHERE ts_text IS NOT NULL)"
)
DROP_UNPARSED_TIMES_SQL = with_cells("SELECT * FROM timed")
PARSE_MEASURES_SQL = with_cells("SELECT * FROM measured")
QUARANTINE_FAILED_STATIONS_SQL = with_cells(
    "SELECT poll_id, station_id, observed_at, level_m, rain_mm, level_row_no, rain_row_no FROM kept"
)
ATTACH_STATION_NAME_SQL = """
SELECT DISTINCT r.poll_id, r.station_id, s.station_name
FROM export_rows r JOIN stations s ON s.station_id = r.station_id
"""
PROJECT_READINGS_SQL = with_cells("SELECT station_name, observed_at, level_m, rain_mm FROM readings")
COLLECT_READINGS_FROM_ROWS_SQL = with_cells("SELECT * FROM readings")
DEDUPE_LANDED_ROWS_SQL = """
SELECT DISTINCT ON (poll_id, station_id, metric, row_no)
       poll_id, station_id, metric, row_no, station_code, ts_text, value_text, landed_at
FROM export_rows
"""
TIME_TEXT_MISMATCHES_SQL = with_cells(
    extra=f"parsed AS (SELECT *, {_parse_time('ts_text')} AS observed_at FROM complete)",
    select="""
SELECT l.poll_id, l.station_id, l.row_no AS level_row_no, r.row_no AS rain_row_no,
       l.ts_text AS level_ts_text, r.ts_text AS rain_ts_text, l.observed_at
FROM parsed l JOIN parsed r
  ON r.metric = 'rain' AND r.poll_id = l.poll_id AND r.station_id = l.station_id
 AND r.observed_at = l.observed_at AND r.ts_text <> l.ts_text
WHERE l.metric = 'level' AND l.observed_at IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM complete x WHERE x.metric = 'rain' AND x.poll_id = l.poll_id
                  AND x.station_id = l.station_id AND x.ts_text = l.ts_text)
""",
)
DUPLICATE_TIME_FANOUT_SQL = with_cells(
    """
SELECT poll_id, station_id, ts_text, level_rows, rain_rows,
       CASE WHEN rain_rows > 0 THEN level_rows * rain_rows ELSE level_rows END AS joined_rows
FROM (
  SELECT poll_id, station_id, ts_text,
         count(*) FILTER (WHERE metric = 'level') AS level_rows,
         count(*) FILTER (WHERE metric = 'rain') AS rain_rows
  FROM complete GROUP BY poll_id, station_id, ts_text
) WHERE level_rows > 1 OR rain_rows > 1
"""
)
UNMATCHED_RAIN_ROWS_SQL = with_cells(
    """
SELECT r.poll_id, r.station_id, r.row_no, r.ts_text, r.value_text
FROM complete r
WHERE r.metric = 'rain' AND NOT EXISTS (
  SELECT 1 FROM complete l WHERE l.metric = 'level' AND l.poll_id = r.poll_id
  AND l.station_id = r.station_id AND l.ts_text = r.ts_text)
"""
)
BAD_NUMBER_CELLS_SQL = with_cells(
    extra=f"""survivors AS (
  SELECT DISTINCT poll_id, station_id, ts_text FROM complete
  WHERE metric = 'level' AND {_parse_time('ts_text')} IS NOT NULL
)""",
    select=f"""
SELECT c.poll_id, c.station_id, c.metric, c.row_no, c.value_text,
       (c.station_code IS NOT NULL AND c.ts_text IS NOT NULL AND {_parse_time('c.ts_text')} IS NOT NULL
        AND (c.metric = 'level' OR (c.metric = 'rain' AND EXISTS (
             SELECT 1 FROM survivors s WHERE s.poll_id = c.poll_id AND s.station_id = c.station_id
             AND s.ts_text = c.ts_text)))) AS fails_unit
FROM cleaned c
WHERE c.value_text IS NOT NULL AND NOT {_is_number('c.value_text')}
""",
)
BAD_TIME_CELLS_SQL = with_cells(
    f"""
SELECT poll_id, station_id, metric, row_no, ts_text FROM cleaned
WHERE ts_text IS NOT NULL AND {_parse_time('ts_text')} IS NULL
"""
)
LATE_ROWS_REPORT_SQL = with_cells(
    f"""
SELECT c.poll_id, c.station_id, c.metric, c.row_no, {_parse_time('c.ts_text')} AS observed_at,
       CAST(p.run_date - INTERVAL 1 DAY AS TIMESTAMP) AS window_start
FROM cleaned c JOIN poll_runs p ON p.poll_id = c.poll_id
WHERE {_parse_time('c.ts_text')} < CAST(p.run_date - INTERVAL 1 DAY AS TIMESTAMP)
"""
)
DECIMAL_MARK_SUSPECTS_SQL = f"""
WITH landed AS (
  SELECT DISTINCT ON (poll_id, station_id, metric, row_no) station_id, metric,
         regexp_replace(value_text, '^{_WS}+|{_WS}+$', '', 'g') AS value_text
  FROM export_rows
)
SELECT station_id, count(value_text) AS n_values,
       count(*) FILTER (WHERE regexp_full_match(value_text, '[0-9]+,[0-9]{{1,2}}')) AS n_suspect
FROM landed WHERE metric = 'level'
GROUP BY station_id HAVING n_suspect > 0
"""
INSERT_IF_ABSENT_SQL = with_cells(
    """
SELECT station_name, observed_at, level_m, rain_mm FROM (
  SELECT *, row_number() OVER (PARTITION BY station_name, observed_at
            ORDER BY poll_id, level_row_no, rain_row_no NULLS FIRST, station_id) AS rn
  FROM readings
) b
WHERE rn = 1 AND NOT EXISTS (
  SELECT 1 FROM stored_readings s WHERE s.station_name = b.station_name AND s.observed_at = b.observed_at)
"""
)
DOWNCAST_MEASURES_SQL = with_cells(
    """
SELECT r.poll_id, r.station_id, r.level_row_no, r.rain_row_no,
       CASE WHEN u.level_err IS NULL OR u.level_err <= 5e-4 THEN CAST(CAST(r.level_m AS FLOAT) AS DOUBLE) ELSE r.level_m END AS level_m,
       CASE WHEN u.rain_err IS NULL OR u.rain_err <= 5e-4 THEN CAST(CAST(r.rain_mm AS FLOAT) AS DOUBLE) ELSE r.rain_mm END AS rain_mm
FROM readings r JOIN (
  SELECT poll_id, station_id,
         max(abs(level_m - CAST(CAST(level_m AS FLOAT) AS DOUBLE))) AS level_err,
         max(abs(rain_mm - CAST(CAST(rain_mm AS FLOAT) AS DOUBLE))) AS rain_err
  FROM readings GROUP BY poll_id, station_id
) u ON u.poll_id = r.poll_id AND u.station_id = r.station_id
"""
)
