-- Jump in power from the meter's previous valid reading.
WITH p AS (SELECT *, lag(power_kw) OVER (PARTITION BY meter_id ORDER BY "timestamp", seq, received_at) AS prev_power_kw FROM meter_readings WHERE coalesce(power_kw BETWEEN 0 AND 500 AND voltage_v BETWEEN 100 AND 300 AND current_a BETWEEN 0 AND 1000, FALSE) AND "timestamp" IS NOT NULL)
SELECT meter_id, seq, "timestamp", timezone('UTC', received_at) AS received_at, prev_power_kw,
       abs(power_kw - prev_power_kw) / greatest(prev_power_kw, 1) * 100 AS spike_pct
FROM p
