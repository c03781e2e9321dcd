WITH r AS (
    SELECT pid, upper(trim(lot_type)) AS lt, land_size, unit_price,
           row_number() OVER (PARTITION BY pid ORDER BY line_no NULLS LAST, upper(trim(lot_type)) NULLS LAST,
                              land_size NULLS LAST, unit_price NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY pid) AS lines
    FROM parcel_land_lines
)
SELECT pid,
       max(lt) FILTER (WHERE rn = 1) AS ltyp1, max(land_size) FILTER (WHERE rn = 1) AS lsize1, max(unit_price) FILTER (WHERE rn = 1) AS lprice1,
       max(lt) FILTER (WHERE rn = 2) AS ltyp2, max(land_size) FILTER (WHERE rn = 2) AS lsize2, max(unit_price) FILTER (WHERE rn = 2) AS lprice2,
       max(lt) FILTER (WHERE rn = 3) AS ltyp3, max(land_size) FILTER (WHERE rn = 3) AS lsize3, max(unit_price) FILTER (WHERE rn = 3) AS lprice3,
       max(lines) AS lines
FROM r GROUP BY pid
