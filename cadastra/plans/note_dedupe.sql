SELECT owner, table_name, column_name,
       min(description COLLATE "binary") AS description,
       count(DISTINCT description) AS notes
FROM field_notes
GROUP BY owner, table_name, column_name
