-- First failed rule and score of every reading.
SELECT meter_id, seq, timezone('UTC', received_at) AS received_at, power_kw, voltage_v, current_a,
       CASE WHEN NOT coalesce(power_kw BETWEEN 0 AND 500, FALSE) THEN 'INVALID_POWER' WHEN NOT coalesce(voltage_v BETWEEN 100 AND 300, FALSE) THEN 'INVALID_VOLTAGE' WHEN NOT coalesce(current_a BETWEEN 0 AND 1000, FALSE) THEN 'INVALID_CURRENT' ELSE 'OK' END AS data_quality_flag, CAST(CASE WHEN coalesce(power_kw BETWEEN 0 AND 500 AND voltage_v BETWEEN 100 AND 300 AND current_a BETWEEN 0 AND 1000, FALSE) THEN 100 ELSE 0 END AS INTEGER) AS quality_score
FROM meter_readings
