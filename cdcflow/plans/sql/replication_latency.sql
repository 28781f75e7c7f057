-- Delays per table and operation over distinct valid rows (DuckDB); medians are the lower middle value.
WITH ev AS (
  SELECT DISTINCT ON (row_key) 'cdc_mysql_inventory_users' AS table_name, op, ts_ms_cdc, ts_ms_sourcedb, create_time_ms
  FROM valid_users_events
  UNION ALL
  SELECT DISTINCT ON (row_key) 'cdc_postgres_inventory_product', op, ts_ms_cdc, ts_ms_sourcedb, create_time_ms
  FROM valid_product_events),
lags AS (
  SELECT table_name, op,
         CASE WHEN op <> 'r' THEN ts_ms_cdc - ts_ms_sourcedb END AS source_lag,
         create_time_ms - ts_ms_cdc AS landing_lag
  FROM ev)
SELECT table_name, op, count(*) AS events,
       min(source_lag) AS source_lag_min, avg(source_lag) AS source_lag_avg, max(source_lag) AS source_lag_max,
       quantile_disc(source_lag, 0.5) AS source_lag_median,
       min(landing_lag) AS landing_lag_min, avg(landing_lag) AS landing_lag_avg, max(landing_lag) AS landing_lag_max,
       quantile_disc(landing_lag, 0.5) AS landing_lag_median
FROM lags GROUP BY table_name, op
