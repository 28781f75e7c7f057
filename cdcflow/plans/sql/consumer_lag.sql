-- Lag of the landing tables behind the retained log per topic partition (DuckDB).
WITH landed AS (
  SELECT json_extract_string(record_metadata, '$.topic') AS topic,
         TRY_CAST(json_extract_string(record_metadata, '$.partition') AS INTEGER) AS "partition",
         TRY_CAST(json_extract_string(record_metadata, '$.offset') AS BIGINT) AS "offset"
  FROM (SELECT record_metadata FROM cdc_mysql_inventory_users UNION ALL
        SELECT record_metadata FROM cdc_postgres_inventory_product)
  WHERE json_valid(record_metadata)),
recs AS (SELECT t.* FROM topic_records t JOIN topic_routes r ON r.topic = t.topic AND r.table_name IS NOT NULL),
marks AS (
  SELECT topic, "partition", max("offset") AS latest_offset,
         (SELECT max(l."offset") FROM landed l WHERE l.topic = recs.topic AND l."partition" = recs."partition") AS landed_offset
  FROM recs GROUP BY topic, "partition")
SELECT m.topic, m."partition", m.latest_offset, m.landed_offset,
       (SELECT count(*) FROM recs r WHERE r.topic = m.topic AND r."partition" = m."partition"
          AND (m.landed_offset IS NULL OR r."offset" > m.landed_offset)) AS pending
FROM marks m
