WITH f AS (
    SELECT source_system, table_schema, table_name,
           arg_min(column_name, (ordinal_position, column_name)) AS first_column
    FROM src_columns
    GROUP BY source_system, table_schema, table_name
)
SELECT source_system, table_schema, table_name, first_column,
       CASE WHEN strpos(first_column, '_') > 0 THEN substr(first_column, 1, strpos(first_column, '_') - 1) END AS prefix
FROM f
