-- Per zone and minute: fact measures.
WITH z AS (SELECT meter_id, upper(trim(grid_zone)) AS grid_zone FROM meters WHERE upper(trim(grid_zone)) IS NOT NULL), t AS (
  SELECT z.grid_zone, date_trunc('minute', make_timestamp(r."timestamp" * 1000000)) AS m, r.*
  FROM meter_readings r JOIN z USING (meter_id) WHERE r."timestamp" IS NOT NULL
)
SELECT grid_zone, CAST(strftime(m, '%Y%m%d%H%M') AS BIGINT) AS time_id, avg(power_kw) AS avg_power_kw, max(fault_num) AS max_fault_num,
       sum(solar_kw) AS total_solar_generated, avg(temperature_c) AS avg_temperature_c, count(*) AS event_count
FROM t GROUP BY grid_zone, m
