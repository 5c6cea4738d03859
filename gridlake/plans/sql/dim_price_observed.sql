-- Distinct (minute, price) pairs, open and current, with the md5-derived key.
WITH p AS (
  SELECT DISTINCT electricity_price_gbp_per_kwh AS price_value,
         date_trunc('minute', make_timestamp("timestamp" * 1000000)) AS effective_date
  FROM meter_readings
  WHERE "timestamp" IS NOT NULL AND electricity_price_gbp_per_kwh IS NOT NULL
)
SELECT ('0x' || substr(md5(CAST(price_value AS VARCHAR) || chr(1) || CAST(effective_date AS VARCHAR)), 1, 15))::BIGINT AS price_id,
       price_value, effective_date, CAST(NULL AS TIMESTAMP) AS expiry_date, TRUE AS is_current
FROM p
