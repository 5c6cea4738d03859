-- One reading per meter and second: smallest seq, earliest arrival.
WITH t AS (
  SELECT *, row_number() OVER (PARTITION BY meter_id, "timestamp" ORDER BY seq, received_at) AS rn
  FROM meter_readings WHERE "timestamp" IS NOT NULL
)
SELECT meter_id, seq, "timestamp", voltage_v, current_a, power_kw, reactive_power_kvar, power_factor, solar_kw, wind_kw, grid_in_kw, grid_out_kw, voltage_fluct_perc, fault_indicator, fault_num, temperature_c, humidity_perc, electricity_price_gbp_per_kwh, timezone('UTC', received_at) AS received_at FROM t WHERE rn = 1
