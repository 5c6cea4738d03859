-- Faults by weekday (Sunday 1) and hour among valid readings.
WITH t AS (SELECT *, make_timestamp("timestamp" * 1000000) AS et FROM meter_readings WHERE coalesce(power_kw BETWEEN 0 AND 500 AND voltage_v BETWEEN 100 AND 300 AND current_a BETWEEN 0 AND 1000, FALSE) AND "timestamp" IS NOT NULL)
SELECT CAST(dayofweek(et) + 1 AS INTEGER) AS day_of_week, CAST(hour(et) AS INTEGER) AS hour, count(*) AS readings,
       count(*) FILTER (WHERE fault_num > 0) AS faulty_readings, max(fault_num) AS worst_fault
FROM t GROUP BY 1, 2
