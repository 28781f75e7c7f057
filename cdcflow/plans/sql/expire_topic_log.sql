-- The retained topic log trimmed by age (from 2026-03-29T12:00Z) and by 2,000,000 bytes per partition (DuckDB).
SELECT topic, "partition", "offset" FROM (
  SELECT *, sum(COALESCE(octet_length(value), 0)) OVER (
      PARTITION BY topic, "partition" ORDER BY "offset" DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS retained
  FROM topic_records)
WHERE "timestamp" >= TIMESTAMPTZ '2026-03-29 12:00:00+00' AND retained <= 2000000
