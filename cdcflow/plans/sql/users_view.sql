-- The users replica as the source table (DuckDB): the image id and data columns of live keys.
SELECT after_id AS id, name, email, password, created_on FROM newest_users_events WHERE op <> 'd'
