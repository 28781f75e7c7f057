-- Latest-dump users rows whose key has a delete event in the landing history (DuckDB).
SELECT id, name, email FROM source_users
WHERE dumped_at = (SELECT max(dumped_at) FROM source_users)
  AND id IN (SELECT id FROM valid_users_events WHERE op = 'd')
