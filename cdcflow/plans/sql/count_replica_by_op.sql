-- Live replica rows per last operation (DuckDB).
SELECT 'users' AS replica, op AS cdc_operation, count(*) AS "rows" FROM newest_users_events WHERE op <> 'd' GROUP BY op
UNION ALL
SELECT 'product', op, count(*) FROM newest_product_events WHERE op <> 'd' GROUP BY op
