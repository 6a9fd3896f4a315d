SELECT * FROM stations WHERE hcn_crn_flag IS NULL
