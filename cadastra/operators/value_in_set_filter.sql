SELECT log_id, db_nm, table_nm FROM refresh_log WHERE db_nm IN ('EDWDEV', 'EDWQA')
