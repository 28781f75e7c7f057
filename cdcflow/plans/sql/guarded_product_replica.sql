-- Product replica with delete markers (DuckDB).
SELECT id, CASE WHEN op <> 'd' THEN name END AS name, CASE WHEN op <> 'd' THEN description END AS description,
       CASE WHEN op <> 'd' THEN created_on END AS created_on,
       lsn, op AS cdc_operation, ts_ms_sourcedb, ts_ms_cdc
FROM newest_product_events
