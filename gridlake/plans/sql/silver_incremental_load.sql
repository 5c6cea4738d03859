-- Silver rows of every valid reading, as loaded over all runs.
SELECT meter_id, seq, timezone('UTC', received_at) AS received_at, make_timestamp("timestamp" * 1000000) AS event_timestamp,
       voltage_v, current_a, power_kw, solar_kw, wind_kw, fault_num, fault_indicator, temperature_c, humidity_perc,
       electricity_price_gbp_per_kwh AS price_gbp, 'OK' AS data_quality_flag, 100 AS quality_score
FROM meter_readings WHERE coalesce(power_kw BETWEEN 0 AND 500 AND voltage_v BETWEEN 100 AND 300 AND current_a BETWEEN 0 AND 1000, FALSE)
