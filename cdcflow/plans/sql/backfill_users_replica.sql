-- Users replica from the whole landing history (DuckDB): newest event per key, live keys only.
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY id
    ORDER BY ts_ms_cdc DESC NULLS LAST, binlog_file DESC, binlog_pos DESC NULLS LAST, "offset" DESC) AS rn
  FROM valid_users_events)
SELECT id, name, email, password, created_on, phone, binlog_gtid, binlog_file, binlog_pos,
       op AS cdc_operation, ts_ms_sourcedb, ts_ms_cdc
FROM ranked WHERE rn = 1 AND op <> 'd'
