-- Each reading with its aligned one-minute window.
SELECT meter_id, seq, timezone('UTC', received_at) AS received_at,
       date_trunc('minute', make_timestamp("timestamp" * 1000000)) AS window_start,
       date_trunc('minute', make_timestamp("timestamp" * 1000000)) + INTERVAL 1 MINUTE AS window_end
FROM meter_readings WHERE "timestamp" IS NOT NULL
