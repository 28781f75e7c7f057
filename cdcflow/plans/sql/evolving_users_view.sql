-- Users rows before and after the phone column appeared, as one table (DuckDB).
SELECT id, name, email, password, created_on, phone FROM newest_users_events WHERE op <> 'd'
