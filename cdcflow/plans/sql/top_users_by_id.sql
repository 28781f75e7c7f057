-- The two highest-id users rows of the latest dump, ranked (DuckDB).
SELECT id, name, email, password, created_on, phone, row_number() OVER (ORDER BY id DESC) AS rank
FROM source_users WHERE dumped_at = (SELECT max(dumped_at) FROM source_users)
ORDER BY id DESC LIMIT 2
