-- Unweighted mean of minute mean demand.
WITH f AS (SELECT date_trunc('minute', make_timestamp("timestamp" * 1000000)) AS m, avg(power_kw) AS avg_power_kw, max(fault_num) AS max_fault_num, sum(solar_kw) AS total_solar_generated, avg(temperature_c) AS avg_temperature_c, count(*) AS event_count FROM meter_readings WHERE "timestamp" IS NOT NULL GROUP BY 1) SELECT avg(avg_power_kw) AS avg_power_kw FROM f
