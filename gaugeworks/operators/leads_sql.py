"""DuckDB SQL for the leads between stations; compares every hour of every pair, so only for small networks."""

from gaugeworks.operators.stored_sql import HOURLY_LEVEL_MEANS_SQL

LEADING_STATIONS_SQL = f"""
WITH hours AS (SELECT station_name, hour, mean_level FROM ({HOURLY_LEVEL_MEANS_SQL}) WHERE NOT isnan(mean_level)),
changes AS (
  SELECT h.station_name, h.hour, h.mean_level - b.mean_level AS change
  FROM hours h JOIN hours b ON b.station_name = h.station_name AND b.hour = h.hour - INTERVAL 1 HOUR
),
pairs AS (
  SELECT DISTINCT a.station_name, b.station_name AS lead_name
  FROM stations a JOIN stations b ON a.collector = b.collector AND a.station_name <> b.station_name
),
lags AS (
  SELECT station_name, lead_name, CAST(lag AS INTEGER) AS lag_hours, round(corr(c.change, e.change), 6) AS correlation, count(*) AS n_hours
  FROM pairs JOIN changes c USING (station_name) CROSS JOIN range(1, 25) l(lag)
  JOIN changes e ON e.station_name = lead_name AND e.hour = c.hour - to_hours(lag)
  GROUP BY ALL
  HAVING count(*) >= 100 AND least(max(c.change) - min(c.change), max(e.change) - min(e.change)) > 0.001
)
SELECT * FROM lags QUALIFY row_number() OVER (PARTITION BY station_name ORDER BY correlation DESC, lag_hours, lead_name) = 1
"""
