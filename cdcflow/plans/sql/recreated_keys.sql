-- Keys with creates after a delete, per landing table (DuckDB).
WITH u AS (
  SELECT DISTINCT ON (row_key) id, op,
         dense_rank() OVER (PARTITION BY id ORDER BY ts_ms_cdc NULLS FIRST, binlog_file, binlog_pos NULLS FIRST, "offset") AS r
  FROM valid_users_events),
p AS (
  SELECT DISTINCT ON (row_key) id, op,
         dense_rank() OVER (PARTITION BY id ORDER BY ts_ms_cdc NULLS FIRST, lsn NULLS FIRST, "offset") AS r
  FROM valid_product_events),
ev AS (SELECT 'cdc_mysql_inventory_users' AS table_name, * FROM u
       UNION ALL SELECT 'cdc_postgres_inventory_product', * FROM p),
fd AS (SELECT table_name, id, min(r) AS first_d FROM ev WHERE op = 'd' GROUP BY ALL)
SELECT ev.table_name, ev.id, count(*) AS recreations
FROM ev JOIN fd USING (table_name, id) WHERE ev.op = 'c' AND ev.r > fd.first_d GROUP BY ALL
