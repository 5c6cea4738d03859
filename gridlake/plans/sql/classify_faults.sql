-- Rule fault code and label of each valid reading.
WITH p AS (SELECT *, lag(power_kw) OVER (PARTITION BY meter_id ORDER BY "timestamp", seq, received_at) AS prev_power_kw FROM meter_readings WHERE coalesce(power_kw BETWEEN 0 AND 500 AND voltage_v BETWEEN 100 AND 300 AND current_a BETWEEN 0 AND 1000, FALSE) AND "timestamp" IS NOT NULL), c AS (SELECT *, CAST(CASE WHEN prev_power_kw IS NULL THEN (CASE WHEN current_a > 500 THEN 2 ELSE 0 END)
            WHEN abs(power_kw - prev_power_kw) / greatest(prev_power_kw, 1) * 100 > 50 OR floor((voltage_v - 230) / 230 * 100 * 100 + 0.5) / 100 < -10 THEN 3
            WHEN current_a > 500 THEN 2
            WHEN floor((voltage_v - 230) / 230 * 100 * 100 + 0.5) / 100 >= -10 AND floor((voltage_v - 230) / 230 * 100 * 100 + 0.5) / 100 < -5 THEN 1
            ELSE 0 END AS INTEGER) AS code FROM p)
SELECT meter_id, seq, "timestamp", timezone('UTC', received_at) AS received_at, code AS fault_num,
       ['normal', 'unstable', 'bad', 'blackout'][code + 1] AS fault_indicator
FROM c
