-- The first users dump as snapshot-read events (DuckDB).
SELECT id, 'r' AS op, name AS after_name, email AS after_email, password AS after_password,
       created_on AS after_created_on, phone AS after_phone
FROM source_users WHERE dumped_at = (SELECT min(dumped_at) FROM source_users)
