-- Users replica with delete markers: the newest event of every key (DuckDB).
SELECT id,
       CASE WHEN op <> 'd' THEN name END AS name, CASE WHEN op <> 'd' THEN email END AS email,
       CASE WHEN op <> 'd' THEN password END AS password, CASE WHEN op <> 'd' THEN created_on END AS created_on,
       CASE WHEN op <> 'd' THEN phone END AS phone,
       binlog_gtid, binlog_file, binlog_pos, op AS cdc_operation, ts_ms_sourcedb, ts_ms_cdc
FROM newest_users_events
