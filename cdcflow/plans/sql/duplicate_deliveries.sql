-- Landing records (topic, partition, offset) present more than once per table (DuckDB).
WITH m AS (
  SELECT 'cdc_mysql_inventory_users' AS table_name, record_metadata, record_content FROM cdc_mysql_inventory_users
  WHERE json_valid(record_metadata)
  UNION ALL
  SELECT 'cdc_postgres_inventory_product', record_metadata, record_content FROM cdc_postgres_inventory_product
  WHERE json_valid(record_metadata))
SELECT table_name, json_extract_string(record_metadata, '$.topic') AS topic,
       json_extract_string(record_metadata, '$.partition')::INTEGER AS "partition",
       json_extract_string(record_metadata, '$.offset')::BIGINT AS "offset",
       count(*) AS copies,
       count(DISTINCT record_metadata || '|' || record_content) = 1 AS identical
FROM m GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
