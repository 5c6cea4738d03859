-- Rows of bronze and silver.
SELECT 'bronze_raw_data' AS layer, count(*) AS row_count FROM meter_readings
UNION ALL
SELECT 'silver_validated_data', count(*) FROM meter_readings WHERE coalesce(power_kw BETWEEN 0 AND 500 AND voltage_v BETWEEN 100 AND 300 AND current_a BETWEEN 0 AND 1000, FALSE)
