-- Valid product landing rows as typed events, duplicates kept (DuckDB).
SELECT id, lsn, op, ts_ms_sourcedb, ts_ms_cdc, "offset", created_on FROM valid_product_events
