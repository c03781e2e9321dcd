WITH tests AS (
    SELECT DISTINCT ON (log_id) log_id, db_nm, schema_nm, table_nm, ts_refresh FROM refresh_log WHERE db_nm IN ('EDWDEV', 'EDWQA')
)
SELECT log_id, db_nm, schema_nm, table_nm, ts_refresh, prod_refresh,
       CAST(floor((epoch_us(ts_refresh) - epoch_us(prod_refresh)) / 1000000) AS BIGINT) AS lag_seconds
FROM (SELECT t.*, (SELECT max(p.ts_refresh) FROM refresh_log p
                   WHERE p.db_nm = 'EDWPRD' AND (p.project_nm IS NULL OR p.project_nm <> 'FDW_HIST')
                     AND p.schema_nm = t.schema_nm AND p.table_nm = t.table_nm AND p.ts_refresh <= t.ts_refresh) AS prod_refresh
      FROM tests t)
