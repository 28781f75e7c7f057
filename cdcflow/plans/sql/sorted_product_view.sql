-- The product view with each row's position in ascending id order (DuckDB).
SELECT after_id AS id, name, description, created_on, row_number() OVER (ORDER BY after_id) AS row_no
FROM newest_product_events WHERE op <> 'd'
