-- Readings failing a range rule, with the rule.
SELECT meter_id, seq, "timestamp", voltage_v, current_a, power_kw, reactive_power_kvar, power_factor, solar_kw, wind_kw, grid_in_kw, grid_out_kw, voltage_fluct_perc, fault_indicator, fault_num, temperature_c, humidity_perc, electricity_price_gbp_per_kwh, timezone('UTC', received_at) AS received_at, CASE WHEN NOT coalesce(power_kw BETWEEN 0 AND 500, FALSE) THEN 'INVALID_POWER' WHEN NOT coalesce(voltage_v BETWEEN 100 AND 300, FALSE) THEN 'INVALID_VOLTAGE' WHEN NOT coalesce(current_a BETWEEN 0 AND 1000, FALSE) THEN 'INVALID_CURRENT' ELSE 'OK' END AS reject_reason FROM meter_readings WHERE NOT coalesce(power_kw BETWEEN 0 AND 500 AND voltage_v BETWEEN 100 AND 300 AND current_a BETWEEN 0 AND 1000, FALSE)
