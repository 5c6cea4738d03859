-- Composite efficiency index over valid readings.
WITH a AS (
  SELECT coalesce(sum(CASE WHEN solar_kw IS NOT NULL AND wind_kw IS NOT NULL THEN solar_kw + wind_kw END), 0.0) AS r,
         sum(power_kw) AS p, count(*) AS n, count(*) FILTER (WHERE fault_num = 0) AS ok
  FROM meter_readings WHERE coalesce(power_kw BETWEEN 0 AND 500 AND voltage_v BETWEEN 100 AND 300 AND current_a BETWEEN 0 AND 1000, FALSE)
)
SELECT CASE WHEN n > 0 THEN 50.0 * (CASE WHEN p = 0 THEN 0.0 ELSE least(1.0, r / p) END) + 50.0 * ok / n END AS efficiency_index FROM a
