SELECT table_name, count(*) AS cols, regexp_replace(table_name, 'VW_PTS_*', '') AS pts_name
FROM src_columns
WHERE source_system = 'EDW' AND contains(table_name, 'VW_PTS') AND NOT contains(table_name, '_HIST')
GROUP BY table_name
