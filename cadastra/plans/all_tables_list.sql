WITH prod AS (
    SELECT c.table_catalog, c.table_schema, c.table_name, c.columns, c.column_names,
           CASE WHEN strpos(c.first_column, '_') > 0 THEN substr(c.first_column, 1, strpos(c.first_column, '_') - 1) END AS prefix,
           k.primary_keys, r.records, r.last_update
    FROM (SELECT table_catalog, table_schema, table_name, count(*) AS columns,
                 string_agg(column_name, ', ' ORDER BY ordinal_position, column_name) AS column_names,
                 arg_min(column_name, (ordinal_position, column_name)) AS first_column
          FROM src_columns WHERE source_system = 'PROD'
          GROUP BY table_catalog, table_schema, table_name) c
    LEFT JOIN (SELECT table_catalog, table_schema, table_name,
                      string_agg(column_name, ', ' ORDER BY ordinal_position, column_name) AS primary_keys
               FROM src_keys WHERE NOT contains(column_name, '_MNC')
               GROUP BY table_catalog, table_schema, table_name) k
           USING (table_catalog, table_schema, table_name)
    LEFT JOIN (SELECT t.schema_name, t.table_name, sum(p.row_count) AS records, max(t.modify_date) AS last_update
               FROM db_tables t
               LEFT JOIN db_partitions p ON p.object_id = t.object_id AND p.index_id IN (0, 1)
               GROUP BY t.schema_name, t.table_name) r
           ON r.schema_name = c.table_schema AND r.table_name = c.table_name
),
latest AS (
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
),
arch AS (
    SELECT 'IAS' AS table_catalog, table_schema, table_name, count(*) AS columns,
           string_agg(column_name, ', ' ORDER BY ordinal_position, column_name) AS column_names,
           CAST(NULL AS VARCHAR) AS prefix, CAST(NULL AS VARCHAR) AS primary_keys,
           CAST(NULL AS BIGINT) AS records, CAST(NULL AS TIMESTAMPTZ) AS last_update
    FROM src_columns WHERE source_system = 'ARCH'
    GROUP BY table_schema, table_name
),
all_tables AS (
    SELECT table_catalog, table_schema, table_name, columns, column_names, prefix, primary_keys, records, last_update FROM prod
    UNION ALL
    SELECT table_catalog, table_schema, table_name, columns, column_names, prefix, primary_keys, records, last_update FROM wh
    UNION ALL
    SELECT table_catalog, table_schema, table_name, columns, column_names, prefix, primary_keys, records, last_update FROM arch
)
SELECT table_catalog, table_schema, table_name, columns, column_names, prefix, primary_keys, records, last_update FROM all_tables
