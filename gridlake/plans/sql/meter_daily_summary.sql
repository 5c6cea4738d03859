-- Per meter and day: readings, valid readings, demand, worst code and solar.
WITH t AS (SELECT *, coalesce(power_kw BETWEEN 0 AND 500 AND voltage_v BETWEEN 100 AND 300 AND current_a BETWEEN 0 AND 1000, FALSE) AS v, CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS day FROM meter_readings WHERE "timestamp" IS NOT NULL)
SELECT meter_id, day, count(*) AS readings, count(*) FILTER (WHERE v) AS valid_readings,
       avg(power_kw) FILTER (WHERE v) AS avg_power_kw, max(power_kw) FILTER (WHERE v) AS max_power_kw,
       max(fault_num) AS max_fault_num, sum(solar_kw) FILTER (WHERE v) AS total_solar_kw
FROM t GROUP BY meter_id, day
