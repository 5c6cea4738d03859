-- Each zone's location name in force now.
WITH c AS (
  SELECT grid_zone, timezone('UTC', changed_at) AS changed_at,
         max(regexp_replace(location_name, '^\s+|\s+$', '', 'g')) AS location_name
  FROM zone_changes GROUP BY 1, 2
), ch AS (
  SELECT *, lag(location_name) OVER (PARTITION BY grid_zone ORDER BY changed_at) AS prev,
         row_number() OVER (PARTITION BY grid_zone ORDER BY changed_at) AS rn FROM c
), v AS (
  SELECT grid_zone, location_name, changed_at AS effective_date,
         lead(changed_at) OVER (PARTITION BY grid_zone ORDER BY changed_at) AS expiry_date
  FROM ch WHERE rn = 1 OR location_name IS DISTINCT FROM prev
) SELECT grid_zone, location_name, effective_date FROM v WHERE expiry_date IS NULL
