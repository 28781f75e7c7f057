-- Time encodings of valid product events decoded (DuckDB).
SELECT "offset",
       CASE WHEN ts_ms_sourcedb <> 0 THEN make_timestamptz(ts_ms_sourcedb * 1000) END AS source_time,
       make_timestamptz(ts_ms_cdc * 1000) AS capture_time,
       created_on
FROM valid_product_events
