-- Latest users dump against the replica: missing, extra and different rows (DuckDB).
WITH s AS (SELECT * FROM source_users WHERE dumped_at = (SELECT max(dumped_at) FROM source_users)),
r AS (SELECT * FROM newest_users_events WHERE op <> 'd'),
j AS (
  SELECT COALESCE(s.id, r.id) AS id, s.id IS NOT NULL AS in_s, r.id IS NOT NULL AS in_r,
         concat_ws(',',
           CASE WHEN s.name IS DISTINCT FROM r.name THEN 'name' END,
           CASE WHEN s.email IS DISTINCT FROM r.email THEN 'email' END,
           CASE WHEN s.password IS DISTINCT FROM r.password THEN 'password' END,
           CASE WHEN s.created_on IS DISTINCT FROM r.created_on THEN 'created_on' END,
           CASE WHEN s.phone IS DISTINCT FROM r.phone THEN 'phone' END) AS cols
  FROM s FULL OUTER JOIN r ON s.id = r.id)
SELECT id, CASE WHEN NOT in_r THEN 'missing' WHEN NOT in_s THEN 'extra' ELSE 'different' END AS status,
       CASE WHEN in_s AND in_r THEN cols END AS columns
FROM j WHERE NOT in_s OR NOT in_r OR cols <> ''
