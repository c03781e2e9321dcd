WITH l AS (
    SELECT DISTINCT pid, upper(trim(sub_code)) AS code, gross_area, unit_type, units FROM parcel_subareas
)
SELECT pid,
       max(units) FILTER (WHERE upper(trim(unit_type)) = 'K') AS htl_keys,
       max(units) FILTER (WHERE upper(trim(unit_type)) = 'R') AS htl_rooms,
       sum(gross_area) AS htl_area
FROM l WHERE code = 'HTL' GROUP BY pid
