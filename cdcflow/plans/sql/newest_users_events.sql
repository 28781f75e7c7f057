-- Newest valid users event of every key (DuckDB), deletes included.
SELECT * FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id
    ORDER BY ts_ms_cdc DESC NULLS LAST, binlog_file DESC, binlog_pos DESC NULLS LAST, "offset" DESC) AS rn
  FROM valid_users_events) WHERE rn = 1
