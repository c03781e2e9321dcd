SELECT source_system, table_schema, table_name, column_name, char_max_length FROM src_columns
WHERE char_max_length BETWEEN 10 AND 255
