-- Runs of at least three consecutive valid readings more than 5 % below 230 V, per meter, with the zone.
WITH v AS (
  SELECT meter_id, seq, "timestamp", received_at, voltage_v,
         floor((voltage_v - 230) / 230 * 100 * 100 + 0.5) / 100 AS fl
  FROM meter_readings
  WHERE "timestamp" IS NOT NULL
    AND coalesce(power_kw BETWEEN 0 AND 500 AND voltage_v BETWEEN 100 AND 300 AND current_a BETWEEN 0 AND 1000, FALSE)
), g AS (
  SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY "timestamp", seq, received_at)
          - row_number() OVER (PARTITION BY meter_id, fl < -5 ORDER BY "timestamp", seq, received_at) AS grp
  FROM v
), e AS (
  SELECT meter_id, arg_min(seq, ("timestamp", seq, received_at)) AS start_seq,
         make_timestamp(min("timestamp") * 1000000) AS start_time, make_timestamp(max("timestamp") * 1000000) AS end_time,
         count(*) AS readings, min(voltage_v) AS min_voltage_v, min(fl) AS deepest_fluct_pct
  FROM g WHERE fl < -5 GROUP BY meter_id, grp HAVING count(*) >= 3
)
SELECT e.*, z.grid_zone
FROM e LEFT JOIN (SELECT meter_id, upper(trim(grid_zone)) AS grid_zone FROM meters WHERE upper(trim(grid_zone)) IS NOT NULL) z USING (meter_id)
