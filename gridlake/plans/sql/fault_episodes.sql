-- Runs of consecutive faulty readings per meter.
WITH d AS (
  SELECT meter_id, seq, "timestamp", coalesce(max(fault_num), 0) AS code
  FROM meter_readings WHERE coalesce(power_kw BETWEEN 0 AND 500 AND voltage_v BETWEEN 100 AND 300 AND current_a BETWEEN 0 AND 1000, FALSE) AND "timestamp" IS NOT NULL GROUP BY meter_id, seq, "timestamp"
), g AS (
  SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY "timestamp", seq)
          - row_number() OVER (PARTITION BY meter_id, code >= 1 ORDER BY "timestamp", seq) AS grp
  FROM d
)
SELECT meter_id, arg_min(seq, ("timestamp", seq)) AS start_seq, make_timestamp(min("timestamp") * 1000000) AS start_time,
       make_timestamp(max("timestamp") * 1000000) AS end_time, count(*) AS readings, CAST(max(code) AS INTEGER) AS worst_fault
FROM g WHERE code >= 1 GROUP BY meter_id, grp
