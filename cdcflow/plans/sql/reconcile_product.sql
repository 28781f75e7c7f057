-- Latest product dump against the replica (DuckDB).
WITH s AS (SELECT * FROM source_product WHERE dumped_at = (SELECT max(dumped_at) FROM source_product)),
r AS (SELECT * FROM newest_product_events WHERE op <> 'd'),
j AS (
  SELECT COALESCE(s.id, r.id) AS id, s.id IS NOT NULL AS in_s, r.id IS NOT NULL AS in_r,
         concat_ws(',',
           CASE WHEN s.name IS DISTINCT FROM r.name THEN 'name' END,
           CASE WHEN s.description IS DISTINCT FROM r.description THEN 'description' END,
           CASE WHEN s.created_on IS DISTINCT FROM r.created_on THEN 'created_on' END) AS cols
  FROM s FULL OUTER JOIN r ON s.id = r.id)
SELECT id, CASE WHEN NOT in_r THEN 'missing' WHEN NOT in_s THEN 'extra' ELSE 'different' END AS status,
       CASE WHEN in_s AND in_r THEN cols END AS columns
FROM j WHERE NOT in_s OR NOT in_r OR cols <> ''
