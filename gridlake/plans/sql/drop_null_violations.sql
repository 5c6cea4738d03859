-- Readings that have a reading time.
SELECT meter_id, seq, "timestamp", voltage_v, current_a, power_kw, reactive_power_kvar, power_factor, solar_kw, wind_kw, grid_in_kw, grid_out_kw, voltage_fluct_perc, fault_indicator, fault_num, temperature_c, humidity_perc, electricity_price_gbp_per_kwh, timezone('UTC', received_at) AS received_at FROM meter_readings WHERE "timestamp" IS NOT NULL
