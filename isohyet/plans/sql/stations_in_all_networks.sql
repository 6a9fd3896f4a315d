SELECT * FROM stations WHERE gsn_flag = 'GSN' AND hcn_crn_flag = 'HCN'
