-- Users row versions with validity intervals from the next event of the key (DuckDB).
WITH ev AS (SELECT DISTINCT ON (row_key) * FROM valid_users_events),
o AS (
  SELECT *, lead(ts_ms_cdc) OVER (PARTITION BY id ORDER BY ts_ms_cdc NULLS FIRST, binlog_file,
                                  binlog_pos NULLS FIRST, "offset") AS valid_to
  FROM ev)
SELECT id, ts_ms_cdc AS valid_from, valid_to, op, name, email, password, created_on, phone FROM o WHERE op <> 'd'
