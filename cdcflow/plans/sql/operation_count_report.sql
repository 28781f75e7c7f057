-- Landing event counts by operation beside replica live-row counts by operation (DuckDB).
SELECT 'cdc_mysql_inventory_users' AS table_name,
       CASE WHEN json_valid(record_content) THEN json_extract_string(record_content, '$.payload.op') END AS cdc_operation,
       count(*) AS events
FROM cdc_mysql_inventory_users GROUP BY 2
UNION ALL
SELECT 'cdc_postgres_inventory_product',
       CASE WHEN json_valid(record_content) THEN json_extract_string(record_content, '$.payload.op') END,
       count(*)
FROM cdc_postgres_inventory_product GROUP BY 2
UNION ALL
SELECT 'replica_mysql_inventory_users', op, count(*) FROM newest_users_events WHERE op <> 'd' GROUP BY op
UNION ALL
SELECT 'replica_postgres_inventory_product', op, count(*) FROM newest_product_events WHERE op <> 'd' GROUP BY op
