"""Equivalent SQL (DuckDB dialect) for run planning and page checks.

Restates :mod:`gaugeworks.plans.planning` and the metadata checks of
:mod:`gaugeworks.plans.collect` and :mod:`gaugeworks.operators.landing`
over the landed tables; the test suite compares both.
"""

from __future__ import annotations

from gaugeworks.jobs import EXAMPLE_URL_TEMPLATE

STATION_CATALOG_SQL = "SELECT station_id, station_name, collector FROM stations WHERE active"

LOOKBACK_WINDOW_SQL = """
SELECT poll_id, CAST(run_date - INTERVAL 1 DAY AS DATE) AS date_from, run_date AS date_to FROM poll_runs
"""

_EXPECTED = """
SELECT p.poll_id, s.station_id, s.station_name
FROM poll_runs p JOIN stations s ON s.active AND (s.collector = p.collector OR s.collector IS NULL)
"""

_URL = (
    "replace(replace(replace(replace('" + EXAMPLE_URL_TEMPLATE + "', '{station_id}', u.station_id), "
    "'{date_from}', strftime(w.date_from, '%Y-%m-%d')), '{date_to}', strftime(w.date_to, '%Y-%m-%d')), "
    "'{metric_code}', CASE m.metric WHEN 'level' THEN 'nivel' ELSE 'chuva' END)"
)

REQUEST_PLAN_SQL = f"""
WITH units AS ({_EXPECTED}),
windows AS ({LOOKBACK_WINDOW_SQL}),
metrics AS (SELECT * FROM (VALUES ('level'), ('rain')) t(metric))
SELECT u.poll_id, u.station_id, m.metric, w.date_from, w.date_to, {_URL} AS url
FROM units u JOIN windows w ON w.poll_id = u.poll_id CROSS JOIN metrics m
"""

STALE_RUN_WINDOWS_SQL = """
SELECT poll_id, collector, run_date, CAST(timezone('UTC', started_at) AS DATE) AS started_date,
       CAST(date_diff('day', run_date, CAST(timezone('UTC', started_at) AS DATE)) AS INTEGER) AS days_behind
FROM poll_runs WHERE run_date < CAST(timezone('UTC', started_at) AS DATE)
"""

USABLE_RESPONSES_SQL = """
SELECT DISTINCT ON (page_id) poll_id, station_id, metric, page_id, body
FROM export_pages WHERE status = 200 AND body IS NOT NULL AND length(body) > 0
"""

REQUIRE_BOTH_METRICS_SQL = """
WITH ok AS (
  SELECT DISTINCT poll_id, station_id, metric, page_id
  FROM export_pages WHERE status = 200 AND body IS NOT NULL AND length(body) > 0
)
SELECT * FROM ok o WHERE
  EXISTS (SELECT 1 FROM ok l WHERE l.poll_id = o.poll_id AND l.station_id = o.station_id AND l.metric = 'level')
  AND EXISTS (SELECT 1 FROM ok r WHERE r.poll_id = o.poll_id AND r.station_id = o.station_id AND r.metric = 'rain')
"""

VALIDATE_LANDED_PAGES_SQL = """
WITH pages AS (
  SELECT page_id, count(*) AS copies, any_value(poll_id) AS poll_id, any_value(station_id) AS station_id,
         any_value(metric) AS metric, any_value(status) AS status, any_value(fetched_at) AS fetched_at,
         bool_or(status IS NULL) AS no_status
  FROM export_pages GROUP BY page_id
),
checked AS (
  SELECT p.*,
    CASE
      WHEN NOT EXISTS (SELECT 1 FROM poll_runs r WHERE r.poll_id = p.poll_id AND r.channel = 'html') THEN 'unknown_poll'
      WHEN NOT EXISTS (SELECT 1 FROM stations s WHERE s.station_id = p.station_id) THEN 'unknown_station'
      WHEN p.metric IS NULL OR p.metric NOT IN ('level', 'rain') THEN 'bad_metric'
      WHEN p.no_status THEN 'transport_error'
      WHEN EXISTS (SELECT 1 FROM pages q WHERE q.poll_id = p.poll_id AND q.station_id = p.station_id
                   AND q.metric = p.metric AND q.page_id <> p.page_id
                   AND (q.fetched_at < p.fetched_at OR (q.fetched_at = p.fetched_at AND q.page_id < p.page_id)))
        THEN 'unit_repeated'
      WHEN p.copies > 1 THEN 'landed_twice'
    END AS problem
  FROM pages p
)
SELECT page_id, problem, copies FROM checked WHERE problem IS NOT NULL
"""
