-- Worst fault code and alert.
SELECT max(fault_num) AS peak_fault, coalesce(max(fault_num) >= 3, FALSE) AS alert
FROM meter_readings WHERE "timestamp" IS NOT NULL
