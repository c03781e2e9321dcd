SELECT pid, line_no, count(*) AS n
FROM parcel_land_lines
GROUP BY pid, line_no
HAVING count(*) > 1
