-- Retained topics with their landing table and record count (DuckDB).
SELECT t.topic,
       CASE WHEN r.topic IS NOT NULL THEN r.table_name ELSE 'CDC_' || upper(replace(t.topic, '.', '_')) END AS table_name,
       count(*) AS records
FROM topic_records t LEFT JOIN topic_routes r ON r.topic = t.topic
GROUP BY t.topic, r.topic, r.table_name
