-- One labelled total per landing table (DuckDB).
SELECT 'cdc_mysql_inventory_users' AS table_name, (SELECT count(*) FROM cdc_mysql_inventory_users) AS events
UNION ALL
SELECT 'cdc_postgres_inventory_product', (SELECT count(*) FROM cdc_postgres_inventory_product)
