-- Newest valid event of every product key (DuckDB).
SELECT id, op, ts_ms_cdc, lsn, "offset", "partition" FROM newest_product_events
