-- Pearson correlation of minute demand and temperature.
WITH f AS (SELECT date_trunc('minute', make_timestamp("timestamp" * 1000000)) AS m, avg(power_kw) AS avg_power_kw, max(fault_num) AS max_fault_num, sum(solar_kw) AS total_solar_generated, avg(temperature_c) AS avg_temperature_c, count(*) AS event_count FROM meter_readings WHERE "timestamp" IS NOT NULL GROUP BY 1), c AS (SELECT * FROM f WHERE avg_power_kw IS NOT NULL AND avg_temperature_c IS NOT NULL)
SELECT CASE WHEN count(*) >= 2 AND stddev_samp(avg_power_kw) > 0 AND stddev_samp(avg_temperature_c) > 0
            THEN covar_samp(avg_power_kw, avg_temperature_c) / (stddev_samp(avg_power_kw) * stddev_samp(avg_temperature_c)) END AS corr
FROM c
