-- Fact keyed by meter with one-hour windows.
WITH r AS (
  SELECT *, date_trunc('hour', make_timestamp("timestamp" * 1000000)) AS h
  FROM meter_readings WHERE "timestamp" IS NOT NULL
)
SELECT meter_id, h AS window_start, avg(power_kw) AS avg_power_kw, max(fault_num) AS max_fault_num, sum(solar_kw) AS total_solar_generated, avg(temperature_c) AS avg_temperature_c, count(*) AS event_count FROM r GROUP BY meter_id, h
