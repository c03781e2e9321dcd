SELECT note_id, regexp_replace(description, '(?i)(value|unit)', '<mark>\1</mark>', 'g') AS highlighted
FROM field_notes
WHERE contains(lower(description), 'unit') AND contains(lower(description), 'value')
