-- Per meter and day: energy from valid power samples held until the next reading, gaps over 15 min left out. Intervals are cut at midnight.
WITH v AS (
  SELECT meter_id, "timestamp", power_kw,
         lag(power_kw) OVER (PARTITION BY meter_id ORDER BY "timestamp", seq, received_at) AS prev_p,
         lag("timestamp") OVER (PARTITION BY meter_id ORDER BY "timestamp", seq, received_at) AS prev_t
  FROM meter_readings
  WHERE "timestamp" IS NOT NULL
    AND coalesce(power_kw BETWEEN 0 AND 500 AND voltage_v BETWEEN 100 AND 300 AND current_a BETWEEN 0 AND 1000, FALSE)
), e AS (
  SELECT meter_id, "timestamp" AS t, prev_p, CASE WHEN "timestamp" - prev_t <= 900 THEN "timestamp" - prev_t END AS held FROM v
), p AS (
  SELECT *, unnest(range((t - coalesce(held, 0)) // 86400, t // 86400 + 1)) AS d FROM e
), s AS (
  SELECT *, CASE WHEN held IS NOT NULL THEN least(t, (d + 1) * 86400) - greatest(t - held, d * 86400) END AS inside FROM p
)
SELECT meter_id, make_timestamp(d * 86400000000)::DATE AS day, count(*) FILTER (d = t // 86400) AS readings,
       sum(prev_p * inside / 3600.0) AS energy_kwh, coalesce(sum(inside), 0) / 3600.0 AS covered_hours
FROM s GROUP BY 1, 2
