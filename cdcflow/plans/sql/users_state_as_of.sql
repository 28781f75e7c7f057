-- The users replica over events captured up to 2026-03-16T00:00:00Z (DuckDB).
SELECT id, name, email, password, created_on, phone, op AS cdc_operation, ts_ms_cdc FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts_ms_cdc DESC, binlog_file DESC,
                               binlog_pos DESC NULLS LAST, "offset" DESC) AS rn
  FROM valid_users_events WHERE ts_ms_cdc <= 1773619200000) WHERE rn = 1 AND op <> 'd'
