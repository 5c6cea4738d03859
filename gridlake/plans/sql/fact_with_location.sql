-- Zone minute facts with the name in force at the minute start.
WITH z AS (SELECT meter_id, upper(trim(grid_zone)) AS grid_zone FROM meters WHERE upper(trim(grid_zone)) IS NOT NULL),
c AS (
  SELECT grid_zone, timezone('UTC', changed_at) AS changed_at,
         max(regexp_replace(location_name, '^\s+|\s+$', '', 'g')) AS location_name
  FROM zone_changes GROUP BY 1, 2
), f AS (
  SELECT z.grid_zone, date_trunc('minute', make_timestamp(r."timestamp" * 1000000)) AS m,
         avg(r.power_kw) AS avg_power_kw, count(*) AS event_count
  FROM meter_readings r JOIN z USING (meter_id) WHERE r."timestamp" IS NOT NULL GROUP BY 1, 2
)
SELECT f.grid_zone, CAST(strftime(f.m, '%Y%m%d%H%M') AS BIGINT) AS time_id, f.avg_power_kw, f.event_count, c.location_name
FROM f ASOF LEFT JOIN c ON f.grid_zone = c.grid_zone AND f.m >= c.changed_at
