-- The final minute fact equals one batch over all rows, plus the last arrival.
WITH r AS (SELECT *, date_trunc('minute', make_timestamp("timestamp" * 1000000)) AS m FROM meter_readings WHERE "timestamp" IS NOT NULL)
SELECT CAST(strftime(m, '%Y%m%d%H%M') AS BIGINT) AS time_id, avg(power_kw) AS avg_power_kw, max(fault_num) AS max_fault_num, sum(solar_kw) AS total_solar_generated, avg(temperature_c) AS avg_temperature_c, count(*) AS event_count, m AS aggregated_timestamp, max(timezone('UTC', received_at)) AS last_received_at FROM r GROUP BY m
