-- Per meter and day: rejections by first failed rule.
WITH t AS (
  SELECT meter_id, CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS day,
         CASE WHEN NOT coalesce(power_kw BETWEEN 0 AND 500, FALSE) THEN 'P'
              WHEN NOT coalesce(voltage_v BETWEEN 100 AND 300, FALSE) THEN 'V'
              WHEN NOT coalesce(current_a BETWEEN 0 AND 1000, FALSE) THEN 'C' ELSE 'OK' END AS f
  FROM meter_readings WHERE "timestamp" IS NOT NULL
)
SELECT meter_id, day, count(*) AS total, count(*) FILTER (WHERE f = 'P') AS invalid_power,
       count(*) FILTER (WHERE f = 'V') AS invalid_voltage, count(*) FILTER (WHERE f = 'C') AS invalid_current,
       100.0 * count(*) FILTER (WHERE f <> 'OK') / count(*) AS reject_pct
FROM t GROUP BY meter_id, day
