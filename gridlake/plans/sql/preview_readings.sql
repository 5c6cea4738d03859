-- The 20 newest valid readings, newest first.
SELECT meter_id, seq, "timestamp", timezone('UTC', received_at) AS received_at, power_kw, voltage_v, current_a, fault_num
FROM meter_readings WHERE coalesce(power_kw BETWEEN 0 AND 500 AND voltage_v BETWEEN 100 AND 300 AND current_a BETWEEN 0 AND 1000, FALSE) AND "timestamp" IS NOT NULL
ORDER BY "timestamp" DESC, meter_id DESC, seq DESC, received_at DESC LIMIT 20
