SELECT * FROM stations WHERE coalesce(hcn_crn_flag, '') NOT IN ('HCN', 'CRN')
