-- Newest valid product event of every key (DuckDB), deletes included.
SELECT * FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id ORDER BY ts_ms_cdc DESC NULLS LAST, lsn DESC NULLS LAST, "offset" DESC) AS rn
  FROM valid_product_events) WHERE rn = 1
