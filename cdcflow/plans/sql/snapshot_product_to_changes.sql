-- The first product dump as snapshot-read events (DuckDB).
SELECT id, 'r' AS op, name AS after_name, description AS after_description, created_on AS after_created_on
FROM source_product WHERE dumped_at = (SELECT min(dumped_at) FROM source_product)
