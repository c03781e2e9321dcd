WITH tables AS (
    SELECT source_system, table_catalog, table_schema, table_name, list_sort(list_distinct(list(column_name))) AS cols
    FROM src_columns GROUP BY ALL
),
keys AS (
    SELECT table_catalog, table_schema, table_name, list(column_name) AS key_cols,
           string_agg(column_name, ', ' ORDER BY ordinal_position, column_name) AS keys
    FROM src_keys WHERE NOT contains(column_name, '_MNC') GROUP BY ALL
),
pairs AS (
    SELECT t.*, p.table_catalog AS p_catalog, p.table_schema AS p_schema, p.table_name AS p_name, p.cols AS p_cols,
           len(list_intersect(t.cols, p.cols)) AS shared
    FROM tables t JOIN tables p ON p.source_system = 'PROD'
    WHERE t.source_system <> 'PROD'
),
best AS (
    SELECT * FROM pairs
    QUALIFY row_number() OVER (PARTITION BY source_system, table_catalog, table_schema, table_name
                               ORDER BY shared DESC, len(p_cols), p_schema, p_name, p_catalog) = 1
)
SELECT source_system, b.table_catalog, b.table_schema, b.table_name,
       CASE WHEN shared > 0 THEN p_schema END AS from_schema, CASE WHEN shared > 0 THEN p_name END AS from_table,
       shared, len(cols) AS cols, shared / len(cols) AS share,
       CASE WHEN shared > 0 AND list_has_all(cols, key_cols) THEN
            CASE WHEN NOT list_contains(cols, 'DATE_KEY') OR list_contains(p_cols, 'DATE_KEY') THEN keys
                 WHEN len(cols) = len(p_cols) + 1 THEN keys || ', DATE_KEY' END END AS primary_keys
FROM best b LEFT JOIN keys k ON k.table_catalog = p_catalog AND k.table_schema = p_schema AND k.table_name = p_name
