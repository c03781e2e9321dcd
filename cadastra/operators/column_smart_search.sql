SELECT note_id, table_name, column_name FROM field_notes
WHERE contains(lower(description), 'unit') AND contains(lower(description), 'value')
