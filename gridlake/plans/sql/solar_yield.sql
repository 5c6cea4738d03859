-- Clear-sky output for the hour and measured ratio, at 300 kW.
WITH t AS (
  SELECT *, hour(make_timestamp("timestamp" * 1000000)) AS h FROM meter_readings
)
SELECT meter_id, seq, "timestamp", timezone('UTC', received_at) AS received_at,
       CASE WHEN h IS NULL THEN NULL WHEN h BETWEEN 7 AND 17 THEN 300 * cos((h - 12) * pi() / 12) ELSE 0.0 END AS clear_sky_kw,
       CASE WHEN h BETWEEN 7 AND 17 THEN solar_kw / (300 * cos((h - 12) * pi() / 12)) END AS yield_ratio
FROM t
