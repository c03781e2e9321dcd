WITH loads AS (
    SELECT DISTINCT schema_nm, table_nm, ts_refresh
    FROM refresh_log
    WHERE db_nm = 'EDWPRD' AND project_nm IS DISTINCT FROM 'FDW_HIST' AND ts_refresh IS NOT NULL
),
steps AS (
    SELECT *, lead(ts_refresh) OVER (PARTITION BY schema_nm, table_nm ORDER BY ts_refresh) AS next_load,
           max(ts_refresh) OVER () AS newest
    FROM loads
)
SELECT schema_nm, table_nm, ts_refresh AS last_load, next_load
FROM steps
WHERE coalesce(next_load, newest) > ts_refresh + INTERVAL 168 HOUR
