-- Watermark of each row: greatest reading time received strictly before it, minus 5 s.
WITH t AS (SELECT meter_id, seq, received_at, "timestamp" FROM meter_readings WHERE "timestamp" IS NOT NULL),
a AS (SELECT received_at, max("timestamp") AS mx FROM t GROUP BY received_at),
p AS (SELECT received_at, max(mx) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM a),
j AS (SELECT t.*, p.before FROM t JOIN p USING (received_at))
SELECT meter_id, seq, timezone('UTC', received_at) AS received_at, make_timestamp("timestamp" * 1000000) AS event_time,
       make_timestamp((before - 5) * 1000000) AS watermark,
       coalesce(date_trunc('minute', make_timestamp("timestamp" * 1000000)) + INTERVAL 1 MINUTE <= make_timestamp((before - 5) * 1000000), FALSE) AS is_late
FROM j
