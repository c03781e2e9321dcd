WITH w AS (
    SELECT table_name, count(*) AS cols, bool_or(column_name = 'DATE_KEY') AS has_date_key
    FROM src_columns WHERE source_system = 'EDW'
    GROUP BY table_name
)
SELECT h.table_name AS hist_name,
       substr(h.table_name, 1, length(h.table_name) - 5) AS current_name,
       h.cols AS hist_cols, c.cols AS current_cols, h.has_date_key,
       h.cols = c.cols + 1 AS one_more
FROM w h
LEFT JOIN w c ON c.table_name = substr(h.table_name, 1, length(h.table_name) - 5)
WHERE suffix(h.table_name, '_HIST')
