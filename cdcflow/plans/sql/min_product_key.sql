-- Smallest product key in the latest dump (DuckDB).
SELECT min(id) AS min_id FROM source_product WHERE dumped_at = (SELECT max(dumped_at) FROM source_product)
