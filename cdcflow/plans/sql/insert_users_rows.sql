-- The latest users dump plus copies of 2026 sign-ups with generated keys (DuckDB).
WITH t AS (SELECT id, name, email, password, created_on, phone FROM source_users
           WHERE dumped_at = (SELECT max(dumped_at) FROM source_users)),
s AS (SELECT *, row_number() OVER (ORDER BY id) AS n FROM t
      WHERE created_on >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND created_on < TIMESTAMPTZ '2027-01-01 00:00:00+00')
SELECT * FROM t
UNION ALL
SELECT (SELECT max(id) FROM t) + n, lower(name), replace(lower(trim(name)), ' ', '') || '@example.com',
       md5(CAST(id AS VARCHAR)), TIMESTAMPTZ '2026-03-30 00:00:00+00', NULL
FROM s
