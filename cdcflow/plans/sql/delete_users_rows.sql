-- The latest users dump without its highest-id row (DuckDB).
WITH t AS (SELECT id, name, email, password, created_on, phone FROM source_users
           WHERE dumped_at = (SELECT max(dumped_at) FROM source_users))
SELECT * FROM t WHERE id <> (SELECT max(id) FROM t)
