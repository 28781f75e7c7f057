-- Rows of the latest dump beside rows of the replica, per table (DuckDB).
WITH c AS (
  SELECT 'users' AS "table",
         (SELECT count(*) FROM source_users WHERE dumped_at = (SELECT max(dumped_at) FROM source_users)) AS source_rows,
         (SELECT count(*) FROM newest_users_events WHERE op <> 'd') AS replica_rows
  UNION ALL
  SELECT 'product',
         (SELECT count(*) FROM source_product WHERE dumped_at = (SELECT max(dumped_at) FROM source_product)),
         (SELECT count(*) FROM newest_product_events WHERE op <> 'd'))
SELECT "table", source_rows, replica_rows, source_rows - replica_rows AS difference FROM c
