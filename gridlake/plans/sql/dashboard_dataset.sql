WITH zoned AS (
  SELECT r.*, upper(regexp_replace(m.grid_zone, '^\s+|\s+$', '', 'g')) AS zone,
         date_trunc('minute', make_timestamp(r."timestamp" * 1000000)) AS minute
  FROM meter_readings r JOIN meters m USING (meter_id)
  WHERE r."timestamp" IS NOT NULL AND m.grid_zone IS NOT NULL),
minutes AS (
  SELECT zone, minute, avg(power_kw) AS power, avg(temperature_c) AS temperature, sum(solar_kw) AS solar,
         max(fault_num) AS fault, count(*) AS n,
         max({'t': "timestamp", 's': seq, 'p': electricity_price_gbp_per_kwh})
           FILTER (WHERE electricity_price_gbp_per_kwh IS NOT NULL) AS last
  FROM zoned GROUP BY zone, minute),
names AS (
  SELECT grid_zone, changed_at::TIMESTAMP AS changed_at, max(regexp_replace(location_name, '^\s+|\s+$', '', 'g')) AS name
  FROM zone_changes GROUP BY ALL)
SELECT zone AS grid_zone, minute AS aggregated_timestamp, (dayofweek(minute) + 1)::INT AS day_of_week,
       dayofweek(minute) IN (0, 6) AS is_weekend, power AS avg_power_kw, temperature AS avg_temperature_c,
       solar AS total_solar_generated, fault AS max_fault_num, n AS event_count,
       last_value(last.p IGNORE NULLS) OVER (PARTITION BY zone ORDER BY minute ROWS UNBOUNDED PRECEDING) AS price_value,
       names.name AS location_name
FROM minutes ASOF LEFT JOIN names ON zone = names.grid_zone AND minute >= names.changed_at
