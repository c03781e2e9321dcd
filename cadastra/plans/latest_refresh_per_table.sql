WITH r AS (
    SELECT * FROM refresh_log
    WHERE db_nm = 'EDWPRD' AND (project_nm IS NULL OR project_nm <> 'FDW_HIST')
)
SELECT db_nm, schema_nm, table_nm,
       arg_max(project_nm, (ts_refresh IS NULL, coalesce(ts_refresh, TIMESTAMPTZ '1900-01-01'), log_id)) AS project_nm,
       'VW_' || table_nm AS fdw_name,
       CASE WHEN bool_or(ts_refresh IS NULL) THEN NULL ELSE max(ts_refresh) END AS last_update
FROM r
GROUP BY db_nm, schema_nm, table_nm
