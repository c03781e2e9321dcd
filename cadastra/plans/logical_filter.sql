WITH dict AS (
    SELECT c.table_name, c.column_name, c.data_type AS type, n.field_label AS description, k.primary_key
    FROM src_columns c
    LEFT JOIN (SELECT DISTINCT table_catalog, table_schema, table_name, column_name, true AS primary_key FROM src_keys) k
           USING (table_catalog, table_schema, table_name, column_name)
    LEFT JOIN (SELECT owner, table_name, column_name, field_label FROM field_notes WHERE note_source = 'MANUAL') n
           ON n.owner = c.table_schema AND n.table_name = c.table_name AND n.column_name = c.column_name
    WHERE c.source_system = 'PROD' AND c.table_schema = 'REAL_PROP'
      AND NOT regexp_matches(c.table_name, '_20[0-9]{2}$')
      AND NOT contains(c.table_name, 'CCV_') AND NOT contains(c.table_name, '_bkup')
      AND NOT contains(c.table_name, '_changelog') AND NOT contains(c.table_name, 'knTest01')
)
SELECT * FROM dict WHERE coalesce(CAST(primary_key AS VARCHAR), 'na') IN ('true', 'na')
