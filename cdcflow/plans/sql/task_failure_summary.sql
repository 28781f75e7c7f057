-- Runs per task and UTC day by state, with the commonest failure code and the longest run (DuckDB).
WITH r AS (SELECT DISTINCT * FROM task_history),
s AS (
  SELECT name, CAST(scheduled_time AS DATE) AS day, count(*) AS runs,
         count(*) FILTER (WHERE state = 'SUCCEEDED') AS succeeded,
         count(*) FILTER (WHERE state = 'FAILED') AS failed,
         count(*) FILTER (WHERE state = 'SKIPPED') AS skipped,
         count(*) FILTER (WHERE state = 'CANCELLED') AS cancelled,
         max(epoch_us(completed_time) - epoch_us(query_start_time)) / 1e6 AS max_duration_s
  FROM r GROUP BY 1, 2),
e AS (
  SELECT name, CAST(scheduled_time AS DATE) AS day, error_code, count(*) AS n FROM r
  WHERE state = 'FAILED' AND error_code IS NOT NULL GROUP BY 1, 2, 3),
t AS (
  SELECT name, day, error_code AS top_error_code FROM (
    SELECT *, row_number() OVER (PARTITION BY name, day ORDER BY n DESC, error_code) AS rn FROM e) WHERE rn = 1)
SELECT s.name, s.day, runs, succeeded, failed, skipped, cancelled, top_error_code, max_duration_s
FROM s LEFT JOIN t USING (name, day)
