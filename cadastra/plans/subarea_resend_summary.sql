WITH g AS (
    SELECT pid, count(*) AS copies, min(updated_at) AS first_at, max(updated_at) AS last_at
    FROM parcel_subareas
    GROUP BY pid, upper(trim(sub_code)), gross_area, unit_type, units
    HAVING count(*) > 1
)
SELECT pid, count(*) AS resent_lines, sum(copies - 1) AS extra_copies, max(copies) AS max_copies,
       CAST(min(epoch_us(last_at) - epoch_us(first_at)) / 1000000 AS DECIMAL(18,6)) AS min_gap_seconds,
       CAST(max(epoch_us(last_at) - epoch_us(first_at)) / 1000000 AS DECIMAL(18,6)) AS max_gap_seconds,
       max(last_at) AS last_resend_at
FROM g
GROUP BY pid
