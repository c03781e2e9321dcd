SELECT pid,
       coalesce(sum(coalesce(units, 0)) FILTER (WHERE upper(trim(ob_code)) = 'FGR' AND upper(trim(ob_type)) = 'A'), 0) AS garsf1,
       coalesce(sum(coalesce(units, 0)) FILTER (WHERE upper(trim(ob_code)) = 'FGR' AND upper(trim(ob_type)) = 'BI'), 0) AS garsf2,
       coalesce(sum(coalesce(units, 0)) FILTER (WHERE upper(trim(ob_code)) = 'FGR' AND upper(trim(ob_type)) = 'B'), 0) AS garsf3,
       coalesce(sum(coalesce(units, 0)) FILTER (WHERE upper(trim(ob_code)) = 'FCG' AND upper(trim(ob_type)) = 'A'), 0) AS garsf4,
       coalesce(sum(coalesce(units, 0)) FILTER (WHERE upper(trim(ob_code)) = 'FGR' AND upper(trim(ob_type)) = 'M'), 0) AS garsf5
FROM parcel_outbuildings GROUP BY pid
