-- Per zone and day: summed import and export samples of valid readings.
WITH z AS (SELECT meter_id, upper(trim(grid_zone)) AS grid_zone FROM meters WHERE upper(trim(grid_zone)) IS NOT NULL), t AS (
  SELECT z.grid_zone, CAST(make_timestamp(r."timestamp" * 1000000) AS DATE) AS day, r.grid_in_kw, r.grid_out_kw
  FROM meter_readings r JOIN z USING (meter_id) WHERE r."timestamp" IS NOT NULL AND coalesce(power_kw BETWEEN 0 AND 500 AND voltage_v BETWEEN 100 AND 300 AND current_a BETWEEN 0 AND 1000, FALSE)
)
SELECT grid_zone, day, sum(grid_in_kw) AS total_import_kw, sum(grid_out_kw) AS total_export_kw,
       sum(grid_in_kw) - sum(grid_out_kw) AS net_import_kw
FROM t GROUP BY grid_zone, day
