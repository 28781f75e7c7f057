-- Live users rows at the last millisecond of each capture day, by brute force (DuckDB).
WITH days AS (
  SELECT d::DATE AS day, epoch_ms(d::TIMESTAMP + INTERVAL 1 DAY) - 1 AS cut
  FROM generate_series(TIMESTAMP '2026-03-02', TIMESTAMP '2026-03-29', INTERVAL 1 DAY) t(d)),
s AS (
  SELECT days.day, e.id, e.op, row_number() OVER (PARTITION BY days.day, e.id ORDER BY e.ts_ms_cdc DESC,
         e.binlog_file DESC, e.binlog_pos DESC NULLS LAST, e."offset" DESC) AS rn
  FROM days JOIN valid_users_events e ON e.ts_ms_cdc <= days.cut)
SELECT days.day, count(s.id) AS live
FROM days LEFT JOIN s ON s.day = days.day AND s.rn = 1 AND s.op <> 'd'
GROUP BY days.day
