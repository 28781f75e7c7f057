-- Retained records of captured tables by include/exclude patterns on the qualified name (DuckDB).
WITH q AS (
  SELECT *, CASE WHEN strpos(topic, '.') > 0 THEN substr(topic, strpos(topic, '.') + 1) END AS qname FROM topic_records)
SELECT topic, "partition", "offset" FROM q
WHERE qname IS NOT NULL AND regexp_full_match(qname, 'inventory\..*')
  AND NOT regexp_full_match(qname, 'inventory\.sess.*') AND NOT regexp_full_match(qname, '.*\.audit')
