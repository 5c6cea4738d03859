-- Per meter and day: mean yield at registered capacity.
WITH t AS (
  SELECT r.meter_id, CAST(make_timestamp(r."timestamp" * 1000000) AS DATE) AS day, r.solar_kw,
         coalesce(m.solar_capacity_kw, 300.0) * cos((hour(make_timestamp(r."timestamp" * 1000000)) - 12) * pi() / 12) AS clear
  FROM meter_readings r JOIN meters m USING (meter_id)
  WHERE r."timestamp" IS NOT NULL AND r.solar_kw IS NOT NULL AND coalesce(power_kw BETWEEN 0 AND 500 AND voltage_v BETWEEN 100 AND 300 AND current_a BETWEEN 0 AND 1000, FALSE)
    AND hour(make_timestamp(r."timestamp" * 1000000)) BETWEEN 7 AND 17
)
SELECT meter_id, day, count(*) AS samples, avg(CASE WHEN clear <> 0 THEN solar_kw / clear END) AS mean_yield_ratio
FROM t GROUP BY meter_id, day
