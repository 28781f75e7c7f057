-- Users events captured earlier than the previous event in binlog order (DuckDB).
WITH ev AS (
  SELECT DISTINCT ON (row_key) * FROM valid_users_events WHERE op <> 'r' AND ts_ms_cdc IS NOT NULL),
o AS (
  SELECT "partition", "offset", binlog_file, binlog_pos, ts_ms_cdc,
         lag(ts_ms_cdc) OVER (ORDER BY binlog_file, binlog_pos NULLS FIRST, "partition", "offset") AS prev_ts_ms_cdc
  FROM ev)
SELECT * FROM o WHERE ts_ms_cdc < prev_ts_ms_cdc
