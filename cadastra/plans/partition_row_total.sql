SELECT t.object_id, t.schema_name, t.table_name,
       sum(p.row_count) AS records,
       count(p.partition_id) AS partitions,
       t.modify_date AS last_update
FROM db_tables t
LEFT JOIN db_partitions p ON p.object_id = t.object_id AND p.index_id IN (0, 1)
GROUP BY t.object_id, t.schema_name, t.table_name, t.modify_date
