-- Broker metadata of every landing row whose metadata parses (DuckDB).
SELECT 'cdc_mysql_inventory_users' AS table_name,
       TRY_CAST(json_extract_string(record_metadata, '$.key.payload.id') AS BIGINT) AS key_id,
       json_extract_string(record_metadata, '$.topic') AS topic,
       TRY_CAST(json_extract_string(record_metadata, '$.partition') AS INTEGER) AS "partition",
       TRY_CAST(json_extract_string(record_metadata, '$.offset') AS BIGINT) AS "offset",
       make_timestamptz(TRY_CAST(json_extract_string(record_metadata, '$.CreateTime') AS BIGINT) * 1000) AS create_time
FROM cdc_mysql_inventory_users WHERE json_valid(record_metadata)
UNION ALL
SELECT 'cdc_postgres_inventory_product',
       TRY_CAST(json_extract_string(record_metadata, '$.key.payload.id') AS BIGINT),
       json_extract_string(record_metadata, '$.topic'),
       TRY_CAST(json_extract_string(record_metadata, '$.partition') AS INTEGER),
       TRY_CAST(json_extract_string(record_metadata, '$.offset') AS BIGINT),
       make_timestamptz(TRY_CAST(json_extract_string(record_metadata, '$.CreateTime') AS BIGINT) * 1000)
FROM cdc_postgres_inventory_product WHERE json_valid(record_metadata)
