-- Valid product landing rows as typed events (DuckDB), the shared base of the product checks.
SELECT
  TRY_CAST(json_extract_string(m, '$.key.payload.id') AS BIGINT) AS id,
  json_extract_string(c, '$.payload.op') AS op,
  TRY_CAST(json_extract_string(c, '$.payload.ts_ms') AS BIGINT) AS ts_ms_cdc,
  TRY_CAST(json_extract_string(c, '$.payload.source.ts_ms') AS BIGINT) AS ts_ms_sourcedb,
  TRY_CAST(json_extract_string(c, '$.payload.source.lsn') AS BIGINT) AS lsn,
  TRY_CAST(json_extract_string(m, '$.offset') AS BIGINT) AS "offset",
  TRY_CAST(json_extract_string(m, '$.partition') AS INTEGER) AS "partition",
  TRY_CAST(json_extract_string(m, '$.CreateTime') AS BIGINT) AS create_time_ms,
  TRY_CAST(json_extract_string(c, '$.payload.after.id') AS BIGINT) AS after_id,
  TRY_CAST(json_extract_string(c, '$.payload.before.id') AS BIGINT) AS before_id,
  json_extract_string(c, '$.payload.after.name') AS name,
  json_extract_string(c, '$.payload.after.description') AS description,
  CASE
    WHEN json_type(c, '$.payload.after.created_on') IN ('BIGINT', 'UBIGINT')
      THEN make_timestamp(json_extract(c, '$.payload.after.created_on')::BIGINT)
    ELSE TRY_CAST(json_extract_string(c, '$.payload.after.created_on') AS TIMESTAMP)
  END AS created_on,
  COALESCE(json_type(c, '$.payload.after'), 'NULL') <> 'NULL' AS has_after,
  md5(m || '|' || c) AS row_key
FROM (SELECT record_metadata AS m, record_content AS c FROM cdc_postgres_inventory_product
      WHERE json_valid(record_metadata) AND json_valid(record_content))
WHERE json_extract_string(m, '$.key.payload.id') IS NOT NULL
  AND json_extract_string(c, '$.payload.op') IS NOT NULL
