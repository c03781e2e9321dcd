WITH latest AS (
    SELECT schema_nm, 'VW_' || table_nm AS fdw_name,
           CASE WHEN bool_or(ts_refresh IS NULL) THEN NULL ELSE max(ts_refresh) END AS last_update
    FROM refresh_log
    WHERE db_nm = 'EDWPRD' AND (project_nm IS NULL OR project_nm <> 'FDW_HIST')
    GROUP BY db_nm, schema_nm, table_nm
)
SELECT fdw_name, count(*) AS schemas, string_agg(DISTINCT schema_nm, ', ' ORDER BY schema_nm) AS schema_names,
       count(DISTINCT CAST(last_update AT TIME ZONE 'UTC' AS DATE)) AS dates
FROM latest GROUP BY fdw_name HAVING count(*) > 1
