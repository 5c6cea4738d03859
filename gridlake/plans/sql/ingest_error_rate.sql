-- Hourly readings, rejections and rejection rate.
WITH t AS (SELECT *, date_trunc('hour', make_timestamp("timestamp" * 1000000)) AS h FROM meter_readings WHERE "timestamp" IS NOT NULL)
SELECT h AS window_start, count(*) AS total, count(*) FILTER (WHERE NOT coalesce(power_kw BETWEEN 0 AND 500 AND voltage_v BETWEEN 100 AND 300 AND current_a BETWEEN 0 AND 1000, FALSE)) AS rejected,
       100.0 * count(*) FILTER (WHERE NOT coalesce(power_kw BETWEEN 0 AND 500 AND voltage_v BETWEEN 100 AND 300 AND current_a BETWEEN 0 AND 1000, FALSE)) / count(*) AS error_rate_pct
FROM t GROUP BY h
