-- Minute facts of one week.
WITH f AS (SELECT date_trunc('minute', make_timestamp("timestamp" * 1000000)) AS m, avg(power_kw) AS avg_power_kw, max(fault_num) AS max_fault_num, sum(solar_kw) AS total_solar_generated, avg(temperature_c) AS avg_temperature_c, count(*) AS event_count FROM meter_readings WHERE "timestamp" IS NOT NULL GROUP BY 1) SELECT CAST(strftime(m, '%Y%m%d%H%M') AS BIGINT) AS time_id, avg_power_kw, max_fault_num, total_solar_generated,
       avg_temperature_c, event_count, m AS aggregated_timestamp
FROM f WHERE m >= TIMESTAMP '2025-03-10 00:00:00' AND m < TIMESTAMP '2025-03-17 00:00:00'
