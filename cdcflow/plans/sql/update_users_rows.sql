-- The latest users dump with rotated passwords for the two highest ids and the lowest id (DuckDB).
WITH t AS (SELECT id, name, email, password, created_on, phone FROM source_users
           WHERE dumped_at = (SELECT max(dumped_at) FROM source_users)),
c AS (SELECT id FROM (SELECT id FROM t ORDER BY id DESC LIMIT 2) UNION SELECT min(id) FROM t)
SELECT id, name, email,
       CASE WHEN id IN (SELECT id FROM c) THEN md5('rotated-' || CAST(id AS VARCHAR)) ELSE password END AS password,
       created_on, phone
FROM t
