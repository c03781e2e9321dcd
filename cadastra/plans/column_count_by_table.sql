SELECT source_system, table_catalog, table_schema, table_name,
       count(*) AS columns,
       string_agg(column_name, ', ' ORDER BY ordinal_position, column_name) AS column_names,
       arg_min(column_name, (ordinal_position, column_name)) AS first_column
FROM src_columns
GROUP BY source_system, table_catalog, table_schema, table_name
