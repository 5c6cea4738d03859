-- Ten meters with most valid readings coded 2 or more.
WITH c AS (SELECT meter_id, count(*) AS fault_readings FROM meter_readings WHERE coalesce(power_kw BETWEEN 0 AND 500 AND voltage_v BETWEEN 100 AND 300 AND current_a BETWEEN 0 AND 1000, FALSE) AND fault_num >= 2 GROUP BY meter_id)
SELECT CAST(row_number() OVER (ORDER BY fault_readings DESC, meter_id) AS INTEGER) AS rank, meter_id, fault_readings
FROM c ORDER BY fault_readings DESC, meter_id LIMIT 10
