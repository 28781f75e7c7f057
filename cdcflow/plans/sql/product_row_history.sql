-- Product row versions with validity intervals (DuckDB).
WITH ev AS (SELECT DISTINCT ON (row_key) * FROM valid_product_events),
o AS (
  SELECT *, lead(ts_ms_cdc) OVER (PARTITION BY id ORDER BY ts_ms_cdc NULLS FIRST, lsn NULLS FIRST, "offset") AS valid_to
  FROM ev)
SELECT id, ts_ms_cdc AS valid_from, valid_to, op, name, description, created_on FROM o WHERE op <> 'd'
