-- Apparent, real and reactive power.
WITH t AS (
  SELECT meter_id, seq, "timestamp", timezone('UTC', received_at) AS received_at,
         voltage_v * current_a / 1000 AS s,
         floor(voltage_v * current_a * power_factor / 1000 * 100 + 0.5) / 100 AS p,
         voltage_v IS NULL OR current_a IS NULL OR power_factor IS NULL AS missing
  FROM meter_readings
)
SELECT meter_id, seq, "timestamp", received_at,
       CASE WHEN missing THEN NULL ELSE s END AS apparent_kva,
       CASE WHEN missing THEN NULL ELSE p END AS real_kw,
       CASE WHEN missing THEN NULL WHEN s > p THEN (CASE WHEN s * s - p * p >= 0 THEN floor(sqrt(s * s - p * p) * 100 + 0.5) / 100 END) ELSE 0.0 END AS reactive_kvar
FROM t
