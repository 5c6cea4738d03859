-- Rows of the three gold tables.
WITH r AS (SELECT *, date_trunc('minute', make_timestamp("timestamp" * 1000000)) AS m FROM meter_readings WHERE "timestamp" IS NOT NULL)
SELECT 'fact_grid_metrics' AS layer, count(DISTINCT m) AS row_count FROM r
UNION ALL SELECT 'dim_time', count(DISTINCT m) FROM r
UNION ALL SELECT 'dim_price', count(*) FROM (SELECT DISTINCT m, electricity_price_gbp_per_kwh FROM r WHERE electricity_price_gbp_per_kwh IS NOT NULL)
