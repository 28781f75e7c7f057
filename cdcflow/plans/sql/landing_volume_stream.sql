-- Landing rows per table and five-minute window with the worst capture-to-landing delay (DuckDB).
WITH l AS (
  SELECT 'cdc_mysql_inventory_users' AS table_name, record_metadata AS m, record_content AS c FROM cdc_mysql_inventory_users
  UNION ALL
  SELECT 'cdc_postgres_inventory_product', record_metadata, record_content FROM cdc_postgres_inventory_product),
r AS (
  SELECT table_name, TRY_CAST(json_extract_string(m, '$.CreateTime') AS BIGINT) AS ct,
         CASE WHEN json_valid(c) THEN TRY_CAST(json_extract_string(c, '$.payload.ts_ms') AS BIGINT) END AS ts
  FROM l WHERE json_valid(m))
SELECT table_name, make_timestamptz((ct // 300000) * 300000 * 1000) AS window_start, count(*) AS records,
       max(ct - ts) AS max_delay_ms
FROM r GROUP BY ALL
