-- Distinct valid changes per table, capture minute and operation (DuckDB).
WITH ev AS (
  SELECT DISTINCT ON (row_key) 'cdc_mysql_inventory_users' AS table_name, op, ts_ms_cdc FROM valid_users_events
  UNION ALL
  SELECT DISTINCT ON (row_key) 'cdc_postgres_inventory_product', op, ts_ms_cdc FROM valid_product_events)
SELECT table_name, date_trunc('minute', make_timestamp(ts_ms_cdc * 1000)) AS minute, op, count(*) AS events
FROM ev WHERE ts_ms_cdc IS NOT NULL GROUP BY ALL
