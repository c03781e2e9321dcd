WITH s AS (
    SELECT area_id, pid, upper(trim(sub_code)) AS sub_code, gross_area, unit_type, units, updated_at FROM parcel_subareas
)
SELECT arg_max(area_id, (updated_at, area_id)) AS area_id, pid, sub_code, gross_area, unit_type, units,
       max(updated_at) AS updated_at, count(*) AS copies
FROM s
GROUP BY pid, sub_code, gross_area, unit_type, units
