-- Product replica after minute batches applied in landing order, last arrival winning (DuckDB).
SELECT id, name, description, created_on, lsn, op AS cdc_operation, ts_ms_sourcedb, ts_ms_cdc
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id ORDER BY floor(create_time_ms / 60000) DESC NULLS LAST, ts_ms_cdc DESC NULLS LAST,
                             lsn DESC NULLS LAST, "offset" DESC) AS rn
  FROM valid_product_events) WHERE rn = 1 AND op <> 'd'
