WITH prod AS (
    SELECT c.table_catalog, c.table_schema, c.table_name, c.columns, c.column_names,
           CASE WHEN strpos(c.first_column, '_') > 0 THEN substr(c.first_column, 1, strpos(c.first_column, '_') - 1) END AS prefix,
           k.primary_keys, r.records, r.last_update
    FROM (SELECT table_catalog, table_schema, table_name, count(*) AS columns,
                 string_agg(column_name, ', ' ORDER BY ordinal_position, column_name) AS column_names,
                 arg_min(column_name, (ordinal_position, column_name)) AS first_column
          FROM src_columns WHERE source_system = 'PROD'
          GROUP BY table_catalog, table_schema, table_name) c
    LEFT JOIN (SELECT table_catalog, table_schema, table_name,
                      string_agg(column_name, ', ' ORDER BY ordinal_position, column_name) AS primary_keys
               FROM src_keys WHERE NOT contains(column_name, '_MNC')
               GROUP BY table_catalog, table_schema, table_name) k
           USING (table_catalog, table_schema, table_name)
    LEFT JOIN (SELECT t.schema_name, t.table_name, sum(p.row_count) AS records, max(t.modify_date) AS last_update
               FROM db_tables t
               LEFT JOIN db_partitions p ON p.object_id = t.object_id AND p.index_id IN (0, 1)
               GROUP BY t.schema_name, t.table_name) r
           ON r.schema_name = c.table_schema AND r.table_name = c.table_name
),
latest AS (
    SELECT db_nm, schema_nm, table_nm, 'VW_' || table_nm AS fdw_name,
           CASE WHEN bool_or(ts_refresh IS NULL) THEN NULL ELSE max(ts_refresh) END AS last_update
    FROM refresh_log
    WHERE db_nm = 'EDWPRD' AND (project_nm IS NULL OR project_nm <> 'FDW_HIST')
    GROUP BY db_nm, schema_nm, table_nm
),
wh AS (
    SELECT 'FDW' AS table_catalog, c.table_schema, c.table_name, c.columns, c.column_names,
           CASE WHEN contains(c.table_name, 'VW_CAMA') AND strpos(c.first_column, '_') > 0
                THEN substr(c.first_column, 1, strpos(c.first_column, '_') - 1) END AS prefix,
           CAST(NULL AS VARCHAR) AS primary_keys, CAST(NULL AS BIGINT) AS records, l.last_update
    FROM (SELECT table_schema, table_name, count(*) AS columns,
                 string_agg(column_name, ', ' ORDER BY ordinal_position, column_name) AS column_names,
                 arg_min(column_name, (ordinal_position, column_name)) AS first_column
          FROM src_columns WHERE source_system = 'EDW'
          GROUP BY table_schema, table_name) c
    LEFT JOIN latest l ON l.schema_nm = c.table_schema AND l.fdw_name = c.table_name
),
base AS (
    SELECT w.table_name AS fdw_name, w.columns AS cols, w.column_names AS fdw_column_names,
           CASE WHEN contains(w.table_name, 'CAMA') THEN 'CAMA'
                WHEN contains(w.table_name, 'VW_PTS_') THEN 'PTS'
                WHEN contains(w.table_name, 'VW_PDM_') THEN 'PDM' END AS db,
           regexp_replace(w.table_name, '^.*VW_CAMA_', '') AS cand,
           CASE WHEN contains(w.table_name, '_HIST')
                THEN regexp_replace(regexp_replace(w.table_name, '^.*VW_CAMA_', ''), '_HIST', '') END AS hist_raw
    FROM wh w
    WHERE w.table_name <> 'CAMA_SALEHIST_HIST'
),
matched AS (
    SELECT b.*, p.table_name AS cama_name, p.prefix, p.primary_keys,
           CAST(l.last_update AT TIME ZONE 'UTC' AS DATE) AS last_update
    FROM base b
    LEFT JOIN (SELECT * FROM prod WHERE table_schema = 'REAL_PROP') p
           ON p.table_name = CASE WHEN b.cand = 'PARCEL_EXTENSIONS' THEN 'PARCEL_EXTENSION' ELSE b.cand END
    LEFT JOIN latest l ON l.fdw_name = b.fdw_name
),
hist AS (
    SELECT *, CASE WHEN hist_raw = 'INC_LF_INC_ACTUAL' THEN 'INCOME_LF_INC_ACTUAL'
                   WHEN hist_raw IS NULL AND cama_name IS NOT NULL THEN cama_name
                   ELSE hist_raw END AS hist_name
    FROM matched
),
groups AS (
    SELECT hist_name, count(*) AS n, count(cama_name) AS current
    FROM hist WHERE hist_name IS NOT NULL GROUP BY hist_name HAVING count(*) > 1
),
cur AS (
    SELECT DISTINCT h.cama_name, h.cols, h.prefix, h.primary_keys
    FROM hist h JOIN groups g USING (hist_name) WHERE h.cama_name IS NOT NULL
),
targets AS (
    SELECT t.fdw_name, t.last_update, t.db, c.prefix AS new_prefix,
           CASE WHEN contains(t.fdw_column_names, 'DATE_KEY') AND c.cols + 1 = t.cols AND c.primary_keys IS NOT NULL
                THEN c.primary_keys || ', DATE_KEY' END AS new_keys
    FROM hist t JOIN groups g USING (hist_name)
    LEFT JOIN cur c ON c.cama_name = t.hist_name
    WHERE t.cama_name IS NULL
),
upd AS (SELECT DISTINCT fdw_name, new_prefix, new_keys FROM targets),
crosswalk AS (
    SELECT h.fdw_name, h.last_update,
           CASE WHEN u.fdw_name IS NOT NULL THEN NULL ELSE h.cama_name END AS cama_name,
           h.cols,
           CASE WHEN u.fdw_name IS NOT NULL THEN u.new_prefix ELSE h.prefix END AS prefix,
           CASE WHEN u.fdw_name IS NOT NULL THEN u.new_keys ELSE h.primary_keys END AS primary_keys,
           h.db
    FROM hist h LEFT JOIN upd u ON u.fdw_name = h.fdw_name
)
SELECT db, count(*) AS n FROM crosswalk GROUP BY db ORDER BY n DESC
