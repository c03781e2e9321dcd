SELECT DISTINCT source_system, table_schema, table_name FROM src_columns
WHERE regexp_matches(table_name, '^vw_(pts|pdm)_.*_20[0-9]{2}$', 'i')
