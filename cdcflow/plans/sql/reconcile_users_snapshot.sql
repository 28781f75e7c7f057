-- Snapshot-read users events against the first dump (DuckDB).
WITH s AS (SELECT * FROM source_users WHERE dumped_at = (SELECT min(dumped_at) FROM source_users)),
r AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts_ms_cdc DESC NULLS LAST, binlog_file DESC,
                                 binlog_pos DESC NULLS LAST, "offset" DESC) AS rn
    FROM valid_users_events WHERE op = 'r') WHERE rn = 1),
j AS (
  SELECT COALESCE(s.id, r.id) AS id, s.id IS NOT NULL AS in_s, r.id IS NOT NULL AS in_r,
         (s.name IS DISTINCT FROM r.name OR s.email IS DISTINCT FROM r.email
          OR s.password IS DISTINCT FROM r.password OR s.created_on IS DISTINCT FROM r.created_on) AS differs
  FROM s FULL OUTER JOIN r ON s.id = r.id)
SELECT id, CASE WHEN NOT in_r THEN 'missing' WHEN NOT in_s THEN 'extra' ELSE 'different' END AS status
FROM j WHERE NOT in_s OR NOT in_r OR differs
