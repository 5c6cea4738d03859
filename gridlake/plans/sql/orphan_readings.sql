-- Readings of meters missing in the registry, per meter.
SELECT meter_id, count(*) AS readings, min(make_timestamp("timestamp" * 1000000)) AS first_event_time,
       max(make_timestamp("timestamp" * 1000000)) AS last_event_time
FROM meter_readings WHERE meter_id NOT IN (SELECT meter_id FROM meters) GROUP BY meter_id
