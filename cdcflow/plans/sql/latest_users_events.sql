-- Newest valid event of every users key (DuckDB).
SELECT id, op, ts_ms_cdc, binlog_file, binlog_pos, "offset", "partition" FROM newest_users_events
