-- Row-image fields declared by the embedded schemas, per topic, with counts (DuckDB).
WITH l AS (
  SELECT record_metadata AS m, record_content AS c FROM cdc_mysql_inventory_users
  UNION ALL SELECT record_metadata, record_content FROM cdc_postgres_inventory_product),
f AS (
  SELECT CASE WHEN json_valid(m) THEN json_extract_string(m, '$.topic') END AS topic,
         unnest(json_extract(c, '$.schema.fields[*]')) AS fld
  FROM l WHERE json_valid(c)),
a AS (SELECT topic, unnest(json_extract(fld, '$.fields[*]')) AS x FROM f WHERE json_extract_string(fld, '$.field') = 'after')
SELECT topic, json_extract_string(x, '$.field') AS field, json_extract_string(x, '$.type') AS type,
       CAST(json_extract(x, '$.optional') AS BOOLEAN) AS optional, json_extract_string(x, '$.name') AS logical,
       count(*) AS records
FROM a GROUP BY ALL
