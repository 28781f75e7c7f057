-- Rows the landing stream appends once caught up: those of the batch landing job (DuckDB).
WITH landed AS (
  SELECT json_extract_string(record_metadata, '$.topic') AS topic,
         TRY_CAST(json_extract_string(record_metadata, '$.partition') AS INTEGER) AS "partition",
         TRY_CAST(json_extract_string(record_metadata, '$.offset') AS BIGINT) AS "offset"
  FROM (SELECT record_metadata FROM cdc_mysql_inventory_users UNION ALL
        SELECT record_metadata FROM cdc_postgres_inventory_product)
  WHERE json_valid(record_metadata)),
t AS (SELECT *, decode(key) AS k FROM topic_records)
SELECT r.table_name, t.topic, t."partition", t."offset", t."timestamp" AS create_time,
       CASE WHEN json_valid(t.k) THEN TRY_CAST(json_extract_string(t.k, '$.payload.id') AS BIGINT) END AS key_id,
       '{"CreateTime":' || epoch_ms(t."timestamp") || ',"key":' || CASE WHEN json_valid(t.k) THEN t.k ELSE 'null' END
         || ',"offset":' || t."offset" || ',"partition":' || t."partition" || ',"topic":' || to_json(t.topic) || '}'
         AS record_metadata,
       decode(t.value) AS record_content
FROM t JOIN topic_routes r ON r.topic = t.topic AND r.table_name IS NOT NULL
WHERE t.value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM landed l WHERE l.topic = t.topic AND l."partition" = t."partition" AND l."offset" = t."offset")
