-- Distinct non-null e-mail addresses of both users dumps (DuckDB).
SELECT email FROM source_users WHERE email IS NOT NULL
  AND dumped_at IN ((SELECT min(dumped_at) FROM source_users), (SELECT max(dumped_at) FROM source_users))
UNION
SELECT email FROM source_users WHERE false
