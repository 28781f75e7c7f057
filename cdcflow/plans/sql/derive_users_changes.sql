-- Net users changes between the first and the last dump (DuckDB).
WITH o AS (SELECT * FROM source_users WHERE dumped_at = (SELECT min(dumped_at) FROM source_users)),
n AS (SELECT * FROM source_users WHERE dumped_at = (SELECT max(dumped_at) FROM source_users))
SELECT COALESCE(o.id, n.id) AS id,
       CASE WHEN o.id IS NULL THEN 'c' WHEN n.id IS NULL THEN 'd' ELSE 'u' END AS op,
       o.email AS before_email, n.email AS after_email, o.password AS before_password, n.password AS after_password
FROM o FULL OUTER JOIN n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL OR o.name IS DISTINCT FROM n.name OR o.email IS DISTINCT FROM n.email
   OR o.password IS DISTINCT FROM n.password OR o.created_on IS DISTINCT FROM n.created_on
   OR o.phone IS DISTINCT FROM n.phone
