SELECT 'log_id' AS "column", CAST(min(log_id) AS VARCHAR) AS min_value, CAST(max(log_id) AS VARCHAR) AS max_value,
       CAST(NULL AS BIGINT) AS "values", count(*) FILTER (WHERE log_id IS NULL) AS nulls FROM refresh_log
UNION ALL
SELECT 'rows_loaded', CAST(min(rows_loaded) AS VARCHAR), CAST(max(rows_loaded) AS VARCHAR), NULL,
       count(*) FILTER (WHERE rows_loaded IS NULL) FROM refresh_log
UNION ALL
SELECT 'ts_refresh', strftime(min(ts_refresh) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'),
       strftime(max(ts_refresh) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), NULL,
       count(*) FILTER (WHERE ts_refresh IS NULL) FROM refresh_log
UNION ALL
SELECT 'logged_at', strftime(min(logged_at) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'),
       strftime(max(logged_at) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), NULL,
       count(*) FILTER (WHERE logged_at IS NULL) FROM refresh_log
UNION ALL
SELECT 'db_nm', NULL, NULL, count(DISTINCT db_nm), count(*) FILTER (WHERE db_nm IS NULL) FROM refresh_log
UNION ALL
SELECT 'schema_nm', NULL, NULL, count(DISTINCT schema_nm), count(*) FILTER (WHERE schema_nm IS NULL) FROM refresh_log
UNION ALL
SELECT 'project_nm', NULL, NULL, count(DISTINCT project_nm), count(*) FILTER (WHERE project_nm IS NULL) FROM refresh_log
UNION ALL
SELECT 'table_nm', NULL, NULL, count(DISTINCT table_nm), count(*) FILTER (WHERE table_nm IS NULL) FROM refresh_log
