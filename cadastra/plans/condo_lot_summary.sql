SELECT condo_pid,
       count(DISTINCT (block, lot)) FILTER (WHERE lot IS NOT NULL) AS totlot,
       min(block) AS miblock, max(block) AS mxblock, min(lot) AS milot, max(lot) AS mxlot,
       count(*) AS lots
FROM condo_lots GROUP BY condo_pid
