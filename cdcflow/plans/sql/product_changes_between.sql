-- Net product changes between the states at 2026-03-09 and 2026-03-23 (DuckDB).
WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY cut, id ORDER BY ts_ms_cdc DESC, lsn DESC NULLS LAST, "offset" DESC) AS rn
  FROM (SELECT 'a' AS cut, * FROM valid_product_events WHERE ts_ms_cdc <= 1773014400000
        UNION ALL SELECT 'b', * FROM valid_product_events WHERE ts_ms_cdc <= 1774224000000)),
a AS (SELECT * FROM s WHERE cut = 'a' AND rn = 1 AND op <> 'd'),
b AS (SELECT * FROM s WHERE cut = 'b' AND rn = 1 AND op <> 'd')
SELECT COALESCE(a.id, b.id) AS id,
       CASE WHEN a.id IS NULL THEN 'c' WHEN b.id IS NULL THEN 'd' ELSE 'u' END AS op,
       a.description AS before_description, b.description AS after_description
FROM a FULL OUTER JOIN b ON a.id = b.id
WHERE a.id IS NULL OR b.id IS NULL OR a.name IS DISTINCT FROM b.name
   OR a.description IS DISTINCT FROM b.description OR a.created_on IS DISTINCT FROM b.created_on
