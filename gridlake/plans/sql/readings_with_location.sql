-- Valid readings with zone and the name in force at the reading time.
WITH z AS (SELECT meter_id, upper(trim(grid_zone)) AS grid_zone FROM meters WHERE upper(trim(grid_zone)) IS NOT NULL),
c AS (
  SELECT grid_zone, timezone('UTC', changed_at) AS changed_at,
         max(regexp_replace(location_name, '^\s+|\s+$', '', 'g')) AS location_name
  FROM zone_changes GROUP BY 1, 2
), r AS (
  SELECT r.meter_id, r.seq, r."timestamp", timezone('UTC', r.received_at) AS received_at, z.grid_zone,
         make_timestamp(r."timestamp" * 1000000) AS et
  FROM meter_readings r JOIN z USING (meter_id)
  WHERE r."timestamp" IS NOT NULL AND coalesce(r.power_kw BETWEEN 0 AND 500 AND r.voltage_v BETWEEN 100 AND 300 AND r.current_a BETWEEN 0 AND 1000, FALSE)
)
SELECT r.meter_id, r.seq, r."timestamp", r.received_at, r.grid_zone, c.location_name
FROM r ASOF LEFT JOIN c ON r.grid_zone = c.grid_zone AND r.et >= c.changed_at
