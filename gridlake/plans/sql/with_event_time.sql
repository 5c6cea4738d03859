-- Each reading with its reading time.
SELECT meter_id, seq, "timestamp", timezone('UTC', received_at) AS received_at,
       make_timestamp("timestamp" * 1000000) AS event_time
FROM meter_readings
