-- Sum of solar samples over rows with a time.
SELECT sum(solar_kw) AS total_solar FROM meter_readings WHERE "timestamp" IS NOT NULL
