-- Valid users events labelled upsert or delete (DuckDB).
SELECT "offset", id, op, CASE WHEN op = 'd' THEN 'delete' ELSE 'upsert' END AS side FROM valid_users_events
