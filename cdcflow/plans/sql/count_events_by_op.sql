-- Landing rows per table and content operation (DuckDB); unusable content counts under null.
SELECT 'cdc_mysql_inventory_users' AS table_name,
       CASE WHEN json_valid(record_content) THEN json_extract_string(record_content, '$.payload.op') END AS op,
       count(*) AS events
FROM cdc_mysql_inventory_users GROUP BY 2
UNION ALL
SELECT 'cdc_postgres_inventory_product',
       CASE WHEN json_valid(record_content) THEN json_extract_string(record_content, '$.payload.op') END,
       count(*)
FROM cdc_postgres_inventory_product GROUP BY 2
