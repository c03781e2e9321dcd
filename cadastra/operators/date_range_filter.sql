SELECT log_id, table_nm, ts_refresh FROM refresh_log
WHERE ts_refresh BETWEEN TIMESTAMPTZ '2024-06-01 00:00:00+00' AND TIMESTAMPTZ '2024-06-30 23:59:59.999999+00'
