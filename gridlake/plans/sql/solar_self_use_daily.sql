-- Share of solar output taken up by the meter's own demand.
SELECT meter_id, CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS day, count(*) AS samples,
       sum(least(solar_kw, power_kw)) / sum(solar_kw) AS self_use_share
FROM meter_readings
WHERE solar_kw > 0 AND "timestamp" IS NOT NULL AND power_kw BETWEEN 0 AND 500
  AND voltage_v BETWEEN 100 AND 300 AND current_a BETWEEN 0 AND 1000
GROUP BY 1, 2
