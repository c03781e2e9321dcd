WITH bases AS (
    SELECT regexp_replace(regexp_replace(table_name, '^.*VW_CAMA_', ''), '_HIST', '') AS base_name, count(DISTINCT table_name) AS views
    FROM src_columns WHERE source_system = 'EDW' AND contains(table_name, 'VW_CAMA_') GROUP BY 1
),
production AS (
    SELECT DISTINCT table_name AS cama_name FROM src_columns WHERE source_system = 'PROD' AND table_schema = 'REAL_PROP'
)
SELECT base_name, cama_name, levenshtein(base_name, cama_name)::INT AS edits,
       1 - levenshtein(base_name, cama_name) / greatest(length(base_name), length(cama_name)) AS similarity, views
FROM bases JOIN production ON levenshtein(base_name, cama_name) <= 3
WHERE base_name NOT IN (SELECT cama_name FROM production)
ORDER BY similarity DESC, base_name, cama_name
