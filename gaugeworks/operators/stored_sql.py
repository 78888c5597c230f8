"""Equivalent SQL (DuckDB dialect) for the stored-readings reports.

Each statement restates one report of :mod:`gaugeworks.operators.stored`
over the ``stored_readings`` and ``stations`` views; the test suite runs both
and compares the results.
"""

from __future__ import annotations

_DEDUPED = """
deduped AS (
  SELECT station_name, observed_at,
         CASE WHEN agree THEN lmin END AS level_m,
         CASE WHEN agree THEN rmin END AS rain_mm,
         NOT agree AS conflict, n_rows
  FROM (
    SELECT station_name, observed_at, count(*) AS n_rows,
           min(level_m) = max(level_m)
           AND (count(rain) = 0 OR (count(rain) = count(*) AND min(rain) = max(rain))) AS agree,
           min(level_m) AS lmin, min(rain) AS rmin
    FROM (SELECT *, CASE WHEN isnan(rain_mm) THEN NULL ELSE rain_mm END AS rain FROM stored_readings)
    GROUP BY station_name, observed_at
  )
),
readings AS (SELECT station_name, observed_at, level_m, rain_mm FROM deduped WHERE NOT conflict)
"""


def _with(select: str, extra: str = "") -> str:
    more = f",\n{extra}" if extra else ""
    return "WITH " + _DEDUPED + more + "\n" + select


DEDUPE_STORED_READINGS_SQL = _with("SELECT * FROM deduped")

LATEST_READING_PER_STATION_SQL = _with(
    """
SELECT station_name, observed_at, level_m, rain_mm, conflict FROM (
  SELECT *, row_number() OVER (PARTITION BY station_name ORDER BY observed_at DESC) AS rn FROM deduped
) WHERE rn = 1
"""
)

STATION_DAILY_COVERAGE_SQL = """
SELECT station_name, CAST(observed_at AS DATE) AS day,
       count(DISTINCT observed_at) AS n_times,
       count(DISTINCT observed_at) FILTER (WHERE rain_mm IS NOT NULL AND NOT isnan(rain_mm)) AS n_with_rain,
       count(*) AS n_rows
FROM stored_readings
GROUP BY station_name, CAST(observed_at AS DATE)
"""

DAILY_RAIN_TOTALS_SQL = _with(
    """
SELECT station_name, CAST(observed_at AS DATE) AS day,
       coalesce(sum(rain_mm), 0.0) AS rain_total, count(*) AS n_times, count(rain_mm) AS n_rain_times
FROM readings GROUP BY station_name, CAST(observed_at AS DATE)
"""
)

DAILY_LEVEL_RANGE_SQL = _with(
    """
SELECT station_name, CAST(observed_at AS DATE) AS day,
       min(level_m) AS min_level, max(level_m) AS max_level,
       arg_min(level_m, observed_at) AS first_level, arg_max(level_m, observed_at) AS last_level
FROM readings GROUP BY station_name, CAST(observed_at AS DATE)
"""
)

HOURLY_LEVEL_MEANS_SQL = _with(
    """
SELECT station_name, date_trunc('hour', observed_at) AS hour,
       avg(level_m) AS mean_level, count(*) AS n_times, coalesce(sum(rain_mm), 0.0) AS rain_sum
FROM readings GROUP BY station_name, date_trunc('hour', observed_at)
"""
)

STATION_GAPS_SQL = """
WITH times AS (SELECT DISTINCT station_name, observed_at FROM stored_readings),
pairs AS (
  SELECT station_name, lag(observed_at) OVER (PARTITION BY station_name ORDER BY observed_at) AS gap_start,
         observed_at AS gap_end
  FROM times
),
intervals AS (SELECT station_name, min(sampling_minutes) AS sampling_minutes FROM stations GROUP BY station_name)
SELECT p.station_name, p.gap_start, p.gap_end,
       CAST(floor(epoch(p.gap_end - p.gap_start) / 60.0 / coalesce(i.sampling_minutes, 60)) - 1 AS BIGINT) AS missing
FROM pairs p LEFT JOIN intervals i ON i.station_name = p.station_name
WHERE p.gap_start IS NOT NULL
  AND epoch(p.gap_end - p.gap_start) / 60.0 > 2 * coalesce(i.sampling_minutes, 60)
"""

RAIN_EVENTS_SQL = _with(
    extra="""rainy AS (
  SELECT station_name, observed_at, rain_mm,
         CASE WHEN lag(observed_at) OVER w IS NULL
                   OR epoch(observed_at - lag(observed_at) OVER w) > 3600 THEN 1 ELSE 0 END AS starts
  FROM readings WHERE rain_mm > 0
  WINDOW w AS (PARTITION BY station_name ORDER BY observed_at)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY station_name ORDER BY observed_at) AS event_no FROM rainy
)""",
    select="""SELECT station_name, min(observed_at) AS event_start, max(observed_at) AS event_end,
       sum(rain_mm) AS rain_total, count(*) AS n_rainy
FROM numbered GROUP BY station_name, event_no
""",
)

STORED_QUALITY_REPORT_SQL = """
WITH rows AS (SELECT *, CASE WHEN isnan(rain_mm) THEN NULL ELSE rain_mm END AS rain FROM stored_readings),
keys AS (
  SELECT station_name, observed_at, count(DISTINCT (level_m, rain)) AS versions
  FROM rows GROUP BY station_name, observed_at
),
wholes AS (
  SELECT station_name, count(*) AS n_whole
  FROM (SELECT DISTINCT station_name, observed_at, level_m, rain_mm FROM stored_readings)
  GROUP BY station_name
)
SELECT r.station_name, count(*) AS n_rows, count(DISTINCT r.observed_at) AS n_times,
       count(*) - any_value(w.n_whole) AS n_repeats,
       any_value(k.n_conflicts) AS n_conflicts,
       count(*) FILTER (WHERE r.rain_mm IS NULL) AS n_null_rain,
       count(*) FILTER (WHERE isnan(r.rain_mm)) AS n_nan_rain,
       min(r.observed_at) AS first_at, max(r.observed_at) AS last_at
FROM rows r
JOIN wholes w ON w.station_name = r.station_name
JOIN (SELECT station_name, count(*) FILTER (WHERE versions > 1) AS n_conflicts FROM keys GROUP BY station_name) k
  ON k.station_name = r.station_name
GROUP BY r.station_name
"""

STORED_KEY_CONFLICTS_SQL = """
WITH rows AS (SELECT *, CASE WHEN isnan(rain_mm) THEN NULL ELSE rain_mm END AS rain FROM stored_readings)
SELECT station_name, observed_at, count(*) AS n_rows, count(DISTINCT (level_m, rain)) AS n_versions,
       min(level_m) AS min_level, max(level_m) AS max_level
FROM rows GROUP BY station_name, observed_at
HAVING count(DISTINCT (level_m, rain)) > 1
"""

ORPHAN_STORED_NAMES_SQL = r"""
WITH names AS (
  SELECT station_name, count(*) AS n_rows, min(observed_at) AS first_at, max(observed_at) AS last_at
  FROM stored_readings GROUP BY station_name
),
catalog AS (
  SELECT station_name,
         regexp_replace(trim(lower(nfc_normalize(station_name)), ' \t\n\r'), '\s+', ' ', 'g') AS name_key
  FROM stations
)
SELECT n.station_name, n.n_rows, n.first_at, n.last_at,
       (SELECT min(c.station_name) FROM catalog c
        WHERE c.name_key = regexp_replace(trim(lower(nfc_normalize(n.station_name)), ' \t\n\r'), '\s+', ' ', 'g')) AS catalog_name
FROM names n
WHERE n.station_name NOT IN (SELECT station_name FROM stations)
"""

LEVEL_RATE_ALERTS_SQL = _with(
    extra="""seq AS (
  SELECT station_name, observed_at, level_m,
         lag(observed_at) OVER w AS prev_at, lag(level_m) OVER w AS prev_level
  FROM readings
  WINDOW w AS (PARTITION BY station_name ORDER BY observed_at)
)""",
    select="""SELECT station_name, prev_at, observed_at, prev_level, level_m,
       (level_m - prev_level) / (epoch(observed_at - prev_at) / 3600.0) AS rate_m_per_h
FROM seq
WHERE prev_at IS NOT NULL AND abs((level_m - prev_level) / (epoch(observed_at - prev_at) / 3600.0)) > 0.5
""",
)

RAIN_INTENSITY_PEAKS_SQL = _with(
    extra="""hourly AS (
  SELECT station_name, date_trunc('hour', observed_at) AS hour, coalesce(sum(rain_mm), 0.0) AS rain
  FROM readings GROUP BY station_name, date_trunc('hour', observed_at)
),
sliding AS (
  SELECT station_name, hour,
         round(sum(rain) OVER (PARTITION BY station_name ORDER BY hour
               RANGE BETWEEN INTERVAL 0 HOUR PRECEDING AND CURRENT ROW), 6) AS s1,
         round(sum(rain) OVER (PARTITION BY station_name ORDER BY hour
               RANGE BETWEEN INTERVAL 2 HOUR PRECEDING AND CURRENT ROW), 6) AS s3,
         round(sum(rain) OVER (PARTITION BY station_name ORDER BY hour
               RANGE BETWEEN INTERVAL 23 HOUR PRECEDING AND CURRENT ROW), 6) AS s24
  FROM hourly
),
peaks AS (SELECT station_name, max(s1) AS p1, max(s3) AS p3, max(s24) AS p24 FROM sliding GROUP BY station_name)""",
    select="""SELECT p.station_name,
       p.p1 AS peak_1h, (SELECT min(hour) FROM sliding s WHERE s.station_name = p.station_name AND s.s1 = p.p1) AS peak_1h_end,
       p.p3 AS peak_3h, (SELECT min(hour) FROM sliding s WHERE s.station_name = p.station_name AND s.s3 = p.p3) AS peak_3h_end,
       p.p24 AS peak_24h, (SELECT min(hour) FROM sliding s WHERE s.station_name = p.station_name AND s.s24 = p.p24) AS peak_24h_end
FROM peaks p
""",
)

STORM_LEVEL_RESPONSE_SQL = f"""
WITH storms AS (
  SELECT *, lead(event_start) OVER (PARTITION BY station_name ORDER BY event_start) AS next_start
  FROM ({RAIN_EVENTS_SQL})
),
levels AS (SELECT * FROM ({DEDUPE_STORED_READINGS_SQL}) WHERE NOT conflict AND NOT isnan(level_m))
SELECT s.station_name, s.event_start, any_value(s.event_end) AS event_end, any_value(s.rain_total) AS rain_total,
       max(l.level_m) FILTER (l.observed_at = s.event_start) AS level_before,
       max(l.level_m) AS peak_level, arg_max(l.observed_at, l.level_m ORDER BY l.observed_at) AS peak_at
FROM storms s LEFT JOIN levels l
  ON l.station_name = s.station_name AND l.observed_at BETWEEN s.event_start AND s.event_end + INTERVAL 24 HOUR
     AND (s.next_start IS NULL OR l.observed_at < s.next_start)
GROUP BY s.station_name, s.event_start
"""

_LEVELS = f"levels AS (SELECT * FROM ({DEDUPE_STORED_READINGS_SQL}) WHERE NOT conflict AND NOT isnan(level_m))"

LEVEL_RATE_ALERTS_PER_STATION_SQL = f"""
WITH {_LEVELS},
steps AS (
  SELECT station_name, observed_at, level_m,
         lag(observed_at) OVER w AS previous_at, lag(level_m) OVER w AS previous_level
  FROM levels WINDOW w AS (PARTITION BY station_name ORDER BY observed_at)
),
limits AS (
  SELECT station_name, min(max_rate_m_h) AS limit_m_h
  FROM stations JOIN station_limits USING (station_id) WHERE NOT isnan(max_rate_m_h) GROUP BY station_name
),
rates AS (
  SELECT steps.*, abs(level_m - previous_level) / (epoch(observed_at - previous_at) / 3600.0) AS rate_m_h,
         coalesce(limit_m_h, 0.5) AS limit_m_h
  FROM steps LEFT JOIN limits USING (station_name) WHERE previous_at IS NOT NULL
)
SELECT * FROM rates WHERE round(rate_m_h, 6) > limit_m_h
"""

CHECKED_READINGS_SQL = f"""
WITH {_LEVELS},
alerts AS ({LEVEL_RATE_ALERTS_PER_STATION_SQL}),
signed AS (
  SELECT l.station_name, l.observed_at, l.level_m, coalesce(sign(a.level_m - a.previous_level), 0) AS turn
  FROM levels l LEFT JOIN alerts a USING (station_name, observed_at)
),
near AS (
  SELECT *, lag(turn) OVER w AS before, lead(turn) OVER w AS next,
         CASE WHEN lag(level_m) OVER w = level_m AND epoch(observed_at - lag(observed_at) OVER w) <= 10800 THEN 0 ELSE 1 END AS starts
  FROM signed WINDOW w AS (PARTITION BY station_name ORDER BY observed_at)
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY station_name ORDER BY observed_at) AS stretch FROM near),
spans AS (
  SELECT *, max(observed_at) OVER s - min(observed_at) OVER s AS span
  FROM numbered WINDOW s AS (PARTITION BY station_name, stretch)
)
SELECT d.station_name, d.observed_at, d.level_m, d.rain_mm,
       CASE WHEN d.conflict THEN 'conflict' WHEN isnan(d.level_m) THEN 'no_level'
            WHEN s.turn * s.next = -1 THEN 'spike'
            WHEN s.turn <> 0 AND coalesce(s.before * s.turn, 0) <> -1 THEN 'jump'
            WHEN epoch(s.span) >= 86400 THEN 'stuck' ELSE 'good' END AS flag
FROM ({DEDUPE_STORED_READINGS_SQL}) d LEFT JOIN spans s USING (station_name, observed_at)
"""
