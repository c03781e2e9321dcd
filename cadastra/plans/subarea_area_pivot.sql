WITH l AS (
    SELECT DISTINCT pid, upper(trim(sub_code)) AS code, gross_area, unit_type, units FROM parcel_subareas
)
SELECT pid,
       coalesce(sum(gross_area) FILTER (WHERE code = 'CRA'), 0) AS area_cra,
       coalesce(sum(gross_area) FILTER (WHERE code = 'OFF'), 0) AS area_off,
       coalesce(sum(gross_area) FILTER (WHERE code = 'RET'), 0) AS area_ret,
       coalesce(sum(gross_area) FILTER (WHERE code = 'GAR'), 0) AS area_gar,
       coalesce(sum(gross_area) FILTER (WHERE code = 'STO'), 0) AS area_sto,
       coalesce(sum(gross_area) FILTER (WHERE code = 'FAC'), 0) AS area_fac,
       coalesce(sum(gross_area) FILTER (WHERE code = 'OTH'), 0) AS area_oth,
       coalesce(sum(gross_area) FILTER (WHERE code = 'FBM'), 0) AS area_fbm,
       coalesce(sum(gross_area) FILTER (WHERE code = '1ST'), 0) AS area_1st,
       coalesce(sum(gross_area) FILTER (WHERE code = '2ND'), 0) AS area_2nd,
       coalesce(sum(gross_area) FILTER (WHERE code = 'UPF'), 0) AS area_upf,
       coalesce(sum(gross_area) FILTER (WHERE code = 'PAF'), 0) AS area_paf,
       coalesce(sum(gross_area) FILTER (WHERE code = 'UFA'), 0) AS area_ufa,
       coalesce(sum(gross_area) FILTER (WHERE code = 'HTL'), 0) AS area_htl,
       coalesce(sum(gross_area) FILTER (WHERE code = 'FDN'), 0) AS area_fdn,
       coalesce(sum(gross_area) FILTER (WHERE code = 'LOF'), 0) AS area_lof,
       coalesce(sum(gross_area) FILTER (WHERE code = 'NRS'), 0) AS area_nrs,
       coalesce(sum(gross_area) FILTER (WHERE code = 'SBD'), 0) AS area_sbd,
       coalesce(sum(gross_area) FILTER (WHERE code = 'UCA'), 0) AS area_uca,
       coalesce(sum(gross_area) FILTER (WHERE code = 'WHS'), 0) AS area_whs,
       coalesce(sum(gross_area) FILTER (WHERE code = 'CLT'), 0) AS area_clt
FROM l GROUP BY pid
