-- Users deletes landed from 2026-03-20 whose key has no row in the earlier replica (DuckDB).
WITH before AS (
  SELECT id FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts_ms_cdc DESC NULLS LAST, binlog_file DESC,
                                 binlog_pos DESC NULLS LAST, "offset" DESC) AS rn
    FROM valid_users_events WHERE create_time_ms < 1773964800000) WHERE rn = 1 AND op <> 'd'),
batch AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts_ms_cdc DESC NULLS LAST, binlog_file DESC,
                                 binlog_pos DESC NULLS LAST, "offset" DESC) AS rn
    FROM valid_users_events WHERE create_time_ms >= 1773964800000) WHERE rn = 1)
SELECT b.id, b.ts_ms_cdc, b."offset" FROM batch b
WHERE b.op = 'd' AND NOT EXISTS (SELECT 1 FROM before r WHERE r.id = b.id)
