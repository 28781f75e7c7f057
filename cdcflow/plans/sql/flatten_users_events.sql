-- Valid users landing rows as typed events, duplicates kept (DuckDB).
SELECT id, binlog_gtid, binlog_file, binlog_pos, op, ts_ms_sourcedb, ts_ms_cdc, "offset", after_id FROM valid_users_events
