-- Minute facts with calendar attributes.
WITH f AS (SELECT date_trunc('minute', make_timestamp("timestamp" * 1000000)) AS m, avg(power_kw) AS avg_power_kw, max(fault_num) AS max_fault_num, sum(solar_kw) AS total_solar_generated, avg(temperature_c) AS avg_temperature_c, count(*) AS event_count FROM meter_readings WHERE "timestamp" IS NOT NULL GROUP BY 1) SELECT CAST(strftime(m, '%Y%m%d%H%M') AS BIGINT) AS time_id, avg_power_kw, max_fault_num, total_solar_generated,
       avg_temperature_c, event_count, m AS aggregated_timestamp,
       CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month, CAST(day(m) AS INTEGER) AS day,
       CAST(hour(m) AS INTEGER) AS hour, CAST(minute(m) AS INTEGER) AS minute,
       CAST(dayofweek(m) + 1 AS INTEGER) AS day_of_week, dayofweek(m) IN (0, 6) AS is_weekend
FROM f
