-- The ten keys with most distinct valid events per landing table (DuckDB).
WITH ev AS (
  SELECT DISTINCT ON (row_key) 'cdc_mysql_inventory_users' AS table_name, id FROM valid_users_events
  UNION ALL
  SELECT DISTINCT ON (row_key) 'cdc_postgres_inventory_product', id FROM valid_product_events),
c AS (SELECT table_name, id, count(*) AS events FROM ev GROUP BY ALL)
SELECT * FROM (
  SELECT table_name, id, events, row_number() OVER (PARTITION BY table_name ORDER BY events DESC, id) AS rank FROM c)
WHERE rank <= 10
