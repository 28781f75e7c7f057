-- Replication runs, newest first, then by name (DuckDB); identical rows take consecutive ranks.
SELECT name, state, error_code, error_message, scheduled_time, next_scheduled_time,
       row_number() OVER (ORDER BY scheduled_time DESC, name,
                          state NULLS FIRST, error_code NULLS FIRST, error_message NULLS FIRST,
                          next_scheduled_time NULLS FIRST) AS rank
FROM task_history
