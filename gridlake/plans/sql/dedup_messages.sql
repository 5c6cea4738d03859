-- First-arriving decoded message per (meter, seq).
WITH o AS (
  SELECT *, json_extract_string(value, '$.meter_id') AS mid, json_extract_string(value, '$.seq') AS sq,
         json_extract_string(value, '$.timestamp') AS ts, json_extract_string(value, '$.power_kw') AS pw
  FROM meter_messages WHERE json_valid(value) AND json_type(value) = 'OBJECT'
), d AS (
  SELECT kafka_partition, kafka_offset, timezone('UTC', kafka_timestamp) AS kafka_timestamp,
         coalesce(TRY_CAST(mid AS BIGINT), TRY_CAST(TRY_CAST(mid AS DOUBLE) AS BIGINT)) AS meter_id,
         coalesce(TRY_CAST(sq AS BIGINT), TRY_CAST(TRY_CAST(sq AS DOUBLE) AS BIGINT)) AS seq,
         coalesce(TRY_CAST(ts AS BIGINT), TRY_CAST(trunc(TRY_CAST(ts AS DOUBLE)) AS BIGINT)) AS "timestamp",
         CASE WHEN isfinite(TRY_CAST(pw AS DOUBLE)) THEN TRY_CAST(pw AS DOUBLE) END AS power_kw
  FROM o
), k AS (
  SELECT *, row_number() OVER (PARTITION BY meter_id, seq ORDER BY kafka_timestamp, kafka_partition, kafka_offset) AS rn
  FROM d WHERE meter_id IS NOT NULL AND seq IS NOT NULL
)
SELECT meter_id, seq, kafka_partition, kafka_offset, kafka_timestamp, "timestamp", power_kw FROM k WHERE rn = 1
