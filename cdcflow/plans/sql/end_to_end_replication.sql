-- Both replicas over the landing tables extended with the newly landed retained records (DuckDB).
WITH landed AS (
  SELECT json_extract_string(record_metadata, '$.topic') AS topic,
         TRY_CAST(json_extract_string(record_metadata, '$.partition') AS INTEGER) AS "partition",
         TRY_CAST(json_extract_string(record_metadata, '$.offset') AS BIGINT) AS "offset"
  FROM (SELECT record_metadata FROM cdc_mysql_inventory_users UNION ALL
        SELECT record_metadata FROM cdc_postgres_inventory_product)
  WHERE json_valid(record_metadata)),
t AS (SELECT *, decode(key) AS k FROM topic_records),
new_rows AS (
  SELECT r.table_name,
         '{"CreateTime":' || epoch_ms(t."timestamp") || ',"key":' || CASE WHEN json_valid(t.k) THEN t.k ELSE 'null' END
           || ',"offset":' || t."offset" || ',"partition":' || t."partition" || ',"topic":' || to_json(t.topic) || '}' AS m,
         decode(t.value) AS c
  FROM t JOIN topic_routes r ON r.topic = t.topic AND r.table_name IS NOT NULL
  WHERE t.value IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM landed l WHERE l.topic = t.topic AND l."partition" = t."partition" AND l."offset" = t."offset")),
ext AS (
  SELECT 'users' AS tbl, record_metadata AS m, record_content AS c FROM cdc_mysql_inventory_users
  UNION ALL SELECT 'product', record_metadata, record_content FROM cdc_postgres_inventory_product
  UNION ALL SELECT CASE table_name WHEN 'cdc_mysql_inventory_users' THEN 'users' ELSE 'product' END, m, c FROM new_rows),
ev AS (
  SELECT tbl,
         TRY_CAST(json_extract_string(m, '$.key.payload.id') AS BIGINT) AS id,
         json_extract_string(c, '$.payload.op') AS op,
         TRY_CAST(json_extract_string(c, '$.payload.ts_ms') AS BIGINT) AS ts_ms_cdc,
         COALESCE(json_extract_string(c, '$.payload.source.file'), '') AS file,
         TRY_CAST(json_extract_string(c, '$.payload.source.pos') AS BIGINT) AS pos,
         TRY_CAST(json_extract_string(c, '$.payload.source.lsn') AS BIGINT) AS lsn,
         TRY_CAST(json_extract_string(m, '$.offset') AS BIGINT) AS "offset"
  FROM ext WHERE json_valid(m) AND json_valid(c)
    AND json_extract_string(m, '$.key.payload.id') IS NOT NULL AND json_extract_string(c, '$.payload.op') IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tbl, id ORDER BY ts_ms_cdc DESC NULLS LAST,
           CASE WHEN tbl = 'users' THEN file END DESC NULLS LAST, CASE WHEN tbl = 'users' THEN pos END DESC NULLS LAST,
           CASE WHEN tbl = 'product' THEN lsn END DESC NULLS LAST, "offset" DESC) AS rn
  FROM ev)
SELECT tbl AS "table", id, op AS cdc_operation, ts_ms_cdc, "offset" FROM ranked WHERE rn = 1 AND op <> 'd'
