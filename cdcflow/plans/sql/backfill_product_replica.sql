-- Product replica from the whole landing history (DuckDB).
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY id ORDER BY ts_ms_cdc DESC NULLS LAST, lsn DESC NULLS LAST, "offset" DESC) AS rn
  FROM valid_product_events)
SELECT id, name, description, created_on, lsn, op AS cdc_operation, ts_ms_sourcedb, ts_ms_cdc
FROM ranked WHERE rn = 1 AND op <> 'd'
