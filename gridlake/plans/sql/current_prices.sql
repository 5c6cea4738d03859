-- Each meter's open price version.
WITH mp AS (
  SELECT meter_id, date_trunc('minute', make_timestamp("timestamp" * 1000000)) AS minute,
         arg_max(electricity_price_gbp_per_kwh, ("timestamp", seq, electricity_price_gbp_per_kwh)) AS price_value
  FROM meter_readings WHERE "timestamp" IS NOT NULL AND electricity_price_gbp_per_kwh IS NOT NULL GROUP BY 1, 2
), ch AS (
  SELECT *, lag(price_value) OVER (PARTITION BY meter_id ORDER BY minute) AS prev,
         row_number() OVER (PARTITION BY meter_id ORDER BY minute) AS rn FROM mp
), v AS (
  SELECT meter_id, price_value, minute AS effective_date,
         lead(minute) OVER (PARTITION BY meter_id ORDER BY minute) AS expiry_date
  FROM ch WHERE rn = 1 OR price_value <> prev
) SELECT meter_id, price_value, effective_date, TRUE AS is_current FROM v WHERE expiry_date IS NULL
