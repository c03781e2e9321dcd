SELECT table_catalog, table_schema, table_name,
       string_agg(column_name, ', ' ORDER BY ordinal_position, column_name) AS primary_keys,
       count(*) AS key_columns
FROM src_keys
WHERE NOT contains(column_name, '_MNC')
GROUP BY table_catalog, table_schema, table_name
