-- The retained topic log after compaction (DuckDB).
SELECT topic, "partition", "offset" FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, key ORDER BY "offset" DESC, "partition" DESC) AS rn
  FROM topic_records WHERE key IS NOT NULL) WHERE rn = 1 AND value IS NOT NULL
