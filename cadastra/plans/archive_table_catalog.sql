WITH arch AS (
    SELECT 'IAS' AS table_catalog, table_schema, table_name, count(*) AS columns,
           string_agg(column_name, ', ' ORDER BY ordinal_position, column_name) AS column_names,
           CAST(NULL AS VARCHAR) AS prefix, CAST(NULL AS VARCHAR) AS primary_keys,
           CAST(NULL AS BIGINT) AS records, CAST(NULL AS TIMESTAMPTZ) AS last_update
    FROM src_columns WHERE source_system = 'ARCH'
    GROUP BY table_schema, table_name
)
SELECT table_catalog, table_schema, table_name, columns, column_names, prefix, primary_keys, records, last_update FROM arch
