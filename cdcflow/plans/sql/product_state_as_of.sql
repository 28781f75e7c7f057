-- The product replica over events captured up to 2026-03-16T00:00:00Z (DuckDB).
SELECT id, name, description, created_on, op AS cdc_operation, ts_ms_cdc FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts_ms_cdc DESC, lsn DESC NULLS LAST, "offset" DESC) AS rn
  FROM valid_product_events WHERE ts_ms_cdc <= 1773619200000) WHERE rn = 1 AND op <> 'd'
