-- Each meter's latest valid reading.
WITH t AS (
  SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY "timestamp" DESC, seq DESC, received_at) AS rn
  FROM meter_readings WHERE coalesce(power_kw BETWEEN 0 AND 500 AND voltage_v BETWEEN 100 AND 300 AND current_a BETWEEN 0 AND 1000, FALSE) AND "timestamp" IS NOT NULL
)
SELECT meter_id, seq, "timestamp", timezone('UTC', received_at) AS received_at, power_kw, voltage_v, current_a, fault_num,
       electricity_price_gbp_per_kwh
FROM t WHERE rn = 1
