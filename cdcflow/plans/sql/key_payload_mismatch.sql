-- Distinct valid events whose row-image id is null or differs from the record key (DuckDB).
WITH ev AS (
  SELECT DISTINCT ON (row_key) 'cdc_mysql_inventory_users' AS table_name, id, "offset", "partition",
         CASE WHEN has_after THEN after_id ELSE before_id END AS image_id
  FROM valid_users_events
  UNION ALL
  SELECT DISTINCT ON (row_key) 'cdc_postgres_inventory_product', id, "offset", "partition",
         CASE WHEN has_after THEN after_id ELSE before_id END
  FROM valid_product_events)
SELECT table_name, "offset", "partition", id AS key_id, image_id FROM ev
WHERE image_id IS NULL OR image_id <> id
