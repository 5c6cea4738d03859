-- Hourly zone demand with means over what had been received before the hour began.
WITH v AS (
  SELECT upper(regexp_replace(m.grid_zone, '^\s+|\s+$', '', 'g')) AS z, make_timestamp(r."timestamp" * 1000000) AS t,
         timezone('UTC', r.received_at) AS came, r.power_kw AS kw, r.temperature_c AS c
  FROM meter_readings r JOIN meters m USING (meter_id)
  WHERE r."timestamp" IS NOT NULL AND m.grid_zone IS NOT NULL AND r.power_kw BETWEEN 0 AND 500
    AND r.voltage_v BETWEEN 100 AND 300 AND r.current_a BETWEEN 0 AND 1000),
hours AS (SELECT z, date_trunc('hour', t) AS h, avg(kw) AS target FROM v GROUP BY 1, 2)
SELECT hours.z AS grid_zone, h AS hour_start, any_value(target) AS target_kw,
       avg(kw) FILTER (t >= h - INTERVAL 1 HOUR) AS last_hour_kw,
       avg(c) FILTER (t >= h - INTERVAL 1 HOUR) AS last_hour_temperature_c,
       avg(kw) FILTER (t >= h - INTERVAL 24 HOUR) AS last_day_kw,
       avg(kw) FILTER (t >= h - INTERVAL 24 HOUR AND t < h - INTERVAL 23 HOUR) AS day_ago_kw,
       avg(kw) FILTER (t < h - INTERVAL 167 HOUR) AS week_ago_kw,
       hour(h)::INT AS hour, (dayofweek(h) + 1)::INT AS day_of_week
FROM hours LEFT JOIN v ON v.z = hours.z AND came < h AND t < h AND t >= h - INTERVAL 168 HOUR
GROUP BY hours.z, h
