SELECT DISTINCT log_id, db_nm, schema_nm, project_nm, table_nm, ts_refresh, logged_at, rows_loaded
FROM refresh_log
