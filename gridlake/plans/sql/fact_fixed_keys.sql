-- Fact variant with constant keys and no temperature.
WITH r AS (
  SELECT *, date_trunc('minute', make_timestamp("timestamp" * 1000000)) AS m
  FROM meter_readings WHERE "timestamp" IS NOT NULL
)
SELECT CAST(1 AS BIGINT) AS time_id, CAST(1 AS BIGINT) AS location_id, CAST(1 AS BIGINT) AS price_id,
       avg(power_kw) AS avg_power_kw, max(fault_num) AS max_fault_num, sum(solar_kw) AS total_solar_generated,
       count(*) AS event_count, m AS aggregated_timestamp
FROM r GROUP BY m
