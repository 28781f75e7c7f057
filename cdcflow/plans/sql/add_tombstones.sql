-- Users landing rows (metadata parses, once each) followed by a tombstone after each delete (DuckDB).
WITH l AS (
  SELECT DISTINCT record_metadata AS m, record_content AS c FROM cdc_mysql_inventory_users WHERE json_valid(record_metadata)),
r AS (
  SELECT json_extract_string(m, '$.topic') AS topic, json_extract_string(m, '$.partition')::INTEGER AS "partition",
         json_extract_string(m, '$.offset')::BIGINT AS "offset",
         TRY_CAST(json_extract_string(m, '$.key.payload.id') AS BIGINT) AS key_id,
         CASE WHEN json_valid(c) THEN json_extract_string(c, '$.payload.op') END AS op
  FROM l)
SELECT topic, "partition", "offset", 0 AS seq, key_id, false AS tombstone FROM r
UNION ALL SELECT topic, "partition", "offset", 1, key_id, true FROM r WHERE op = 'd'
