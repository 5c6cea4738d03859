-- Each landing day's readings against every expectation.
WITH r AS (
  SELECT *, timezone('UTC', received_at)::DATE AS day, count(*) OVER (PARTITION BY meter_id, seq) AS copies FROM meter_readings
), checks(load_day, expectation, holds) AS (
  SELECT day, 'timestamp_present', "timestamp" IS NOT NULL FROM r
  UNION ALL SELECT day, 'known_meter', meter_id IN (SELECT meter_id FROM meters) FROM r
  UNION ALL SELECT day, 'unique_reading', copies = 1 FROM r
  UNION ALL SELECT day, 'power_range', power_kw BETWEEN 0 AND 500 FROM r WHERE power_kw IS NOT NULL
  UNION ALL SELECT day, 'voltage_range', voltage_v BETWEEN 100 AND 300 FROM r WHERE voltage_v IS NOT NULL
  UNION ALL SELECT day, 'current_range', current_a BETWEEN 0 AND 1000 FROM r WHERE current_a IS NOT NULL
  UNION ALL SELECT day, 'solar_range', solar_kw BETWEEN 0 AND 300 FROM r WHERE solar_kw IS NOT NULL
  UNION ALL SELECT day, 'wind_range', wind_kw BETWEEN 0 AND 200 FROM r WHERE wind_kw IS NOT NULL
  UNION ALL SELECT day, 'humidity_range', humidity_perc BETWEEN 25 AND 98 FROM r WHERE humidity_perc IS NOT NULL
  UNION ALL SELECT day, 'price_range', electricity_price_gbp_per_kwh BETWEEN 0.06::DOUBLE AND 0.35::DOUBLE FROM r WHERE electricity_price_gbp_per_kwh IS NOT NULL
  UNION ALL SELECT day, 'fault_range', fault_num BETWEEN 0 AND 3 FROM r WHERE fault_num IS NOT NULL
  UNION ALL SELECT day, 'fault_label',
         lower(regexp_replace(fault_indicator, '^\s+|\s+$', '', 'g')) = ['normal', 'unstable', 'bad', 'blackout'][fault_num + 1]
  FROM r WHERE fault_num BETWEEN 0 AND 3 AND fault_indicator IS NOT NULL
)
SELECT load_day, expectation, count(*) AS checked, count(*) FILTER (NOT holds) AS failed, count(*) FILTER (NOT holds) = 0 AS success
FROM checks GROUP BY 1, 2
