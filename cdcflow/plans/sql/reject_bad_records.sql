-- Landing rows that cannot be applied, with the first failing reason (DuckDB).
WITH l AS (
  SELECT 'cdc_mysql_inventory_users' AS table_name, record_metadata, record_content FROM cdc_mysql_inventory_users
  UNION ALL
  SELECT 'cdc_postgres_inventory_product', record_metadata, record_content FROM cdc_postgres_inventory_product),
r AS (
  SELECT *, CASE
      WHEN NOT json_valid(record_metadata) OR NOT json_valid(record_content) THEN 'bad_json'
      WHEN json_extract_string(record_metadata, '$.key.payload.id') IS NULL THEN 'null_key'
      WHEN json_extract_string(record_content, '$.payload.op') IS NULL THEN 'null_op' END AS reason
  FROM l)
SELECT * FROM r WHERE reason IS NOT NULL
