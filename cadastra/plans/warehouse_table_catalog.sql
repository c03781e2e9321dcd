WITH latest AS (
    SELECT db_nm, schema_nm, table_nm, 'VW_' || table_nm AS fdw_name,
           CASE WHEN bool_or(ts_refresh IS NULL) THEN NULL ELSE max(ts_refresh) END AS last_update
    FROM refresh_log
    WHERE db_nm = 'EDWPRD' AND (project_nm IS NULL OR project_nm <> 'FDW_HIST')
    GROUP BY db_nm, schema_nm, table_nm
),
wh AS (
    SELECT 'FDW' AS table_catalog, c.table_schema, c.table_name, c.columns, c.column_names,
           CASE WHEN contains(c.table_name, 'VW_CAMA') AND strpos(c.first_column, '_') > 0
                THEN substr(c.first_column, 1, strpos(c.first_column, '_') - 1) END AS prefix,
           CAST(NULL AS VARCHAR) AS primary_keys, CAST(NULL AS BIGINT) AS records, l.last_update
    FROM (SELECT table_schema, table_name, count(*) AS columns,
                 string_agg(column_name, ', ' ORDER BY ordinal_position, column_name) AS column_names,
                 arg_min(column_name, (ordinal_position, column_name)) AS first_column
          FROM src_columns WHERE source_system = 'EDW'
          GROUP BY table_schema, table_name) c
    LEFT JOIN latest l ON l.schema_nm = c.table_schema AND l.fdw_name = c.table_name
)
SELECT table_catalog, table_schema, table_name, columns, column_names, prefix, primary_keys, last_update FROM wh
