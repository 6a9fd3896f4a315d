SELECT count(*) AS n_total,
       count(*) FILTER (gsn_flag = 'GSN') AS n_gsn,
       count(*) FILTER (hcn_crn_flag = 'HCN') AS n_hcn,
       count(*) FILTER (hcn_crn_flag = 'CRN') AS n_crn,
       count(*) FILTER (hcn_crn_flag IS NULL) AS n_blank,
       count(*) FILTER (coalesce(hcn_crn_flag, '') NOT IN ('HCN', 'CRN')) AS n_neither,
       count(*) FILTER (gsn_flag = 'GSN' AND hcn_crn_flag = 'HCN') AS n_gsn_hcn,
       count(*) FILTER (gsn_flag = 'GSN' AND hcn_crn_flag = 'CRN') AS n_gsn_crn
FROM stations
