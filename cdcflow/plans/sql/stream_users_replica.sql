-- Users replica after minute batches applied in landing order, last arrival winning (DuckDB).
SELECT id, name, email, password, created_on, phone, binlog_gtid, binlog_file, binlog_pos,
       op AS cdc_operation, ts_ms_sourcedb, ts_ms_cdc
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id ORDER BY floor(create_time_ms / 60000) DESC NULLS LAST, ts_ms_cdc DESC NULLS LAST,
                             binlog_file DESC, binlog_pos DESC NULLS LAST, "offset" DESC) AS rn
  FROM valid_users_events) WHERE rn = 1 AND op <> 'd'
