-- Net product changes between the first and the last dump (DuckDB).
WITH o AS (SELECT * FROM source_product WHERE dumped_at = (SELECT min(dumped_at) FROM source_product)),
n AS (SELECT * FROM source_product WHERE dumped_at = (SELECT max(dumped_at) FROM source_product))
SELECT COALESCE(o.id, n.id) AS id,
       CASE WHEN o.id IS NULL THEN 'c' WHEN n.id IS NULL THEN 'd' ELSE 'u' END AS op,
       o.description AS before_description, n.description AS after_description
FROM o FULL OUTER JOIN n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL OR o.name IS DISTINCT FROM n.name
   OR o.description IS DISTINCT FROM n.description OR o.created_on IS DISTINCT FROM n.created_on
