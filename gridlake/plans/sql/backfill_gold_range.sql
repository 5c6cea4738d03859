-- Facts over early-received rows, with 2025-03-15 rebuilt from all rows.
WITH r AS (SELECT *, date_trunc('minute', make_timestamp("timestamp" * 1000000)) AS m FROM meter_readings WHERE "timestamp" IS NOT NULL),
early AS (SELECT CAST(strftime(m, '%Y%m%d%H%M') AS BIGINT) AS time_id, avg(power_kw) AS avg_power_kw, max(fault_num) AS max_fault_num, sum(solar_kw) AS total_solar_generated, avg(temperature_c) AS avg_temperature_c, count(*) AS event_count, m AS aggregated_timestamp FROM r WHERE received_at < TIMESTAMPTZ '2025-03-20 00:00:00+00' GROUP BY m),
day AS (SELECT CAST(strftime(m, '%Y%m%d%H%M') AS BIGINT) AS time_id, avg(power_kw) AS avg_power_kw, max(fault_num) AS max_fault_num, sum(solar_kw) AS total_solar_generated, avg(temperature_c) AS avg_temperature_c, count(*) AS event_count, m AS aggregated_timestamp FROM r WHERE m >= TIMESTAMP '2025-03-15 00:00:00' AND m < TIMESTAMP '2025-03-16 00:00:00' GROUP BY m)
SELECT * FROM early WHERE aggregated_timestamp < TIMESTAMP '2025-03-15 00:00:00' OR aggregated_timestamp >= TIMESTAMP '2025-03-16 00:00:00'
UNION ALL SELECT * FROM day
