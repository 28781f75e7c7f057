-- The product replica as the source table (DuckDB).
SELECT after_id AS id, name, description, created_on FROM newest_product_events WHERE op <> 'd'
