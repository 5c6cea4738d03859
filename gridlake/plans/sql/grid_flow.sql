-- Import from and export to the grid.
SELECT meter_id, seq, "timestamp", timezone('UTC', received_at) AS received_at,
       CASE WHEN power_kw IS NULL OR solar_kw IS NULL OR wind_kw IS NULL THEN NULL
            ELSE floor(greatest(power_kw - (solar_kw + wind_kw), 0.0) * 100 + 0.5) / 100 END AS import_kw,
       CASE WHEN power_kw IS NULL OR solar_kw IS NULL OR wind_kw IS NULL THEN NULL
            ELSE floor(greatest((solar_kw + wind_kw) - power_kw, 0.0) * 100 + 0.5) / 100 END AS export_kw
FROM meter_readings
