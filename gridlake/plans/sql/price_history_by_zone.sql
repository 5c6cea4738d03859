-- Each network zone's versioned price history.
WITH z AS (
  SELECT meter_id, upper(regexp_replace(grid_zone, '^\s+|\s+$', '', 'g')) AS grid_zone FROM meters WHERE grid_zone IS NOT NULL
), mp AS (
  SELECT grid_zone, date_trunc('minute', make_timestamp("timestamp" * 1000000)) AS minute,
         arg_max(electricity_price_gbp_per_kwh, ("timestamp", seq, electricity_price_gbp_per_kwh)) AS price_value
  FROM meter_readings JOIN z USING (meter_id)
  WHERE "timestamp" IS NOT NULL AND electricity_price_gbp_per_kwh IS NOT NULL GROUP BY 1, 2
), ch AS (
  SELECT *, lag(price_value) OVER (PARTITION BY grid_zone ORDER BY minute) AS prev FROM mp
), v AS (
  SELECT grid_zone, price_value, minute AS effective_date,
         lead(minute) OVER (PARTITION BY grid_zone ORDER BY minute) AS expiry_date
  FROM ch WHERE prev IS NULL OR price_value <> prev
) SELECT *, expiry_date IS NULL AS is_current FROM v
