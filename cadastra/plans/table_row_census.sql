SELECT 'parcel_records' AS table_name, count(*) AS records FROM parcel_records
UNION ALL SELECT 'condo_records', count(*) FROM condo_records
UNION ALL SELECT 'parcel_subareas', count(*) FROM parcel_subareas
UNION ALL SELECT 'parcel_outbuildings', count(*) FROM parcel_outbuildings
UNION ALL SELECT 'parcel_land_lines', count(*) FROM parcel_land_lines
UNION ALL SELECT 'condo_lots', count(*) FROM condo_lots
UNION ALL SELECT 'src_columns', count(*) FROM src_columns
UNION ALL SELECT 'src_keys', count(*) FROM src_keys
UNION ALL SELECT 'db_tables', count(*) FROM db_tables
UNION ALL SELECT 'db_partitions', count(*) FROM db_partitions
UNION ALL SELECT 'refresh_log', count(*) FROM refresh_log
UNION ALL SELECT 'field_notes', count(*) FROM field_notes
