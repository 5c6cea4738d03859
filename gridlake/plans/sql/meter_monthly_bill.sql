-- Imported energy and cost per meter and month, from half-hourly means of de-duplicated valid readings.
WITH c AS (
  SELECT meter_id, "timestamp" // 1800 AS half, grid_in_kw AS kw, electricity_price_gbp_per_kwh AS price,
         row_number() OVER (PARTITION BY meter_id, "timestamp" ORDER BY seq, grid_in_kw DESC, electricity_price_gbp_per_kwh DESC) AS rn
  FROM meter_readings
  WHERE power_kw BETWEEN 0 AND 500 AND voltage_v BETWEEN 100 AND 300 AND current_a BETWEEN 0 AND 1000
    AND "timestamp" IS NOT NULL AND grid_in_kw IS NOT NULL AND electricity_price_gbp_per_kwh IS NOT NULL
), h AS (
  SELECT meter_id, half, 0.5 * avg(kw) AS kwh, 0.5 * avg(kw * price) AS cost FROM c WHERE rn = 1 GROUP BY 1, 2
)
SELECT meter_id, date_trunc('month', make_timestamp(half * 1800000000))::DATE AS month,
       count(*) AS half_hours, sum(kwh) AS import_kwh, sum(cost) AS cost_gbp
FROM h GROUP BY 1, 2
