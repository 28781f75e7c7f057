-- Events landed after a strictly newer event of their key, per landing table (DuckDB).
WITH u AS (
  SELECT DISTINCT ON (row_key) id, create_time_ms, ts_ms_cdc,
         dense_rank() OVER (PARTITION BY id ORDER BY ts_ms_cdc NULLS FIRST, binlog_file, binlog_pos NULLS FIRST, "offset") AS r
  FROM valid_users_events),
p AS (
  SELECT DISTINCT ON (row_key) id, create_time_ms, ts_ms_cdc,
         dense_rank() OVER (PARTITION BY id ORDER BY ts_ms_cdc NULLS FIRST, lsn NULLS FIRST, "offset") AS r
  FROM valid_product_events),
lu AS (SELECT e.* FROM u e WHERE EXISTS (SELECT 1 FROM u f WHERE f.id = e.id AND f.r > e.r AND f.create_time_ms < e.create_time_ms)),
lp AS (SELECT e.* FROM p e WHERE EXISTS (SELECT 1 FROM p f WHERE f.id = e.id AND f.r > e.r AND f.create_time_ms < e.create_time_ms))
SELECT 'cdc_mysql_inventory_users' AS table_name, count(*) AS late_events, count(DISTINCT id) AS late_keys,
       max(create_time_ms - ts_ms_cdc) AS max_delay_ms FROM lu
UNION ALL
SELECT 'cdc_postgres_inventory_product', count(*), count(DISTINCT id), max(create_time_ms - ts_ms_cdc) FROM lp
