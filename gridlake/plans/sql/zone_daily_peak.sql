-- The quarter hour of greatest summed demand per zone and day.
WITH q AS (
  SELECT meter_id, make_timestamp("timestamp" // 900 * 900000000) AS quarter, avg(power_kw) AS kw FROM meter_readings
  WHERE "timestamp" IS NOT NULL AND power_kw BETWEEN 0 AND 500
    AND voltage_v BETWEEN 100 AND 300 AND current_a BETWEEN 0 AND 1000
  GROUP BY 1, 2
), l AS (
  SELECT upper(regexp_replace(grid_zone, '^\s+|\s+$', '', 'g')) AS grid_zone, quarter, round(sum(kw), 6) AS load_kw
  FROM q JOIN meters USING (meter_id) WHERE meters.grid_zone IS NOT NULL GROUP BY 1, 2
)
SELECT grid_zone, CAST(quarter AS DATE) AS day, arg_max(quarter, {'l': load_kw, 'q': -epoch(quarter)}) AS peak_start,
       max(load_kw) AS peak_kw, avg(load_kw) AS mean_kw, avg(load_kw) / nullif(max(load_kw), 0) AS load_factor
FROM l GROUP BY 1, 2
