-- Distinct valid users events with key-changing updates split in two (DuckDB).
WITH ev AS (SELECT DISTINCT ON (row_key) * FROM valid_users_events),
m AS (SELECT *, op = 'u' AND before_id IS NOT NULL AND after_id IS NOT NULL AND before_id <> after_id AS moved FROM ev)
SELECT "partition", "offset", 0 AS seq, id, op FROM m WHERE NOT moved
UNION ALL SELECT "partition", "offset", 0, before_id, 'd' FROM m WHERE moved
UNION ALL SELECT "partition", "offset", 1, after_id, 'c' FROM m WHERE moved
