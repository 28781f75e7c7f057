-- What merging product events landed from 2026-03-20 into the earlier product replica would do (DuckDB).
WITH before AS (
  SELECT id FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts_ms_cdc DESC NULLS LAST, lsn DESC NULLS LAST, "offset" DESC) AS rn
    FROM valid_product_events WHERE create_time_ms < 1773964800000) WHERE rn = 1 AND op <> 'd'),
batch AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts_ms_cdc DESC NULLS LAST, lsn DESC NULLS LAST, "offset" DESC) AS rn
    FROM valid_product_events WHERE create_time_ms >= 1773964800000) WHERE rn = 1)
SELECT b.id, b.op,
       CASE WHEN r.id IS NULL AND b.op <> 'd' THEN 'insert'
            WHEN r.id IS NOT NULL AND b.op <> 'd' THEN 'update'
            WHEN r.id IS NOT NULL THEN 'delete' ELSE 'discard' END AS action
FROM batch b LEFT JOIN before r ON r.id = b.id
