-- Users key-change chains followed to their final key (DuckDB, recursive).
WITH RECURSIVE ev AS (SELECT DISTINCT ON (row_key) * FROM valid_users_events),
moved AS (
  SELECT before_id AS id, after_id AS next_id, row_number() OVER (
           PARTITION BY before_id ORDER BY ts_ms_cdc DESC NULLS LAST, binlog_file DESC,
           binlog_pos DESC NULLS LAST, "offset" DESC) AS rn
  FROM ev WHERE op = 'u' AND before_id IS NOT NULL AND after_id IS NOT NULL AND before_id <> after_id),
edges AS (SELECT id, next_id FROM moved WHERE rn = 1),
walk(start, cur, hops, path) AS (
  SELECT id, next_id, 1, [id, next_id] FROM edges
  UNION ALL
  SELECT w.start, e.next_id, w.hops + 1, list_append(w.path, e.next_id)
  FROM walk w JOIN edges e ON e.id = w.cur
  WHERE NOT list_contains(w.path, e.next_id))
SELECT start AS id, arg_max(cur, hops) AS final_id, max(hops) AS hops FROM walk GROUP BY start
