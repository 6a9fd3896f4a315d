SELECT selection, station_id, station_name
FROM (
    SELECT 'GSN' AS selection, * FROM stations WHERE gsn_flag = 'GSN'
    UNION ALL SELECT hcn_crn_flag, * FROM stations WHERE hcn_crn_flag IN ('HCN', 'CRN')
    UNION ALL SELECT 'GSN+' || hcn_crn_flag, * FROM stations
              WHERE gsn_flag = 'GSN' AND hcn_crn_flag IN ('HCN', 'CRN')
    UNION ALL SELECT 'blank', * FROM stations WHERE hcn_crn_flag IS NULL
    UNION ALL SELECT 'neither', * FROM stations
              WHERE coalesce(hcn_crn_flag, '') NOT IN ('HCN', 'CRN')
    UNION ALL SELECT 'no_wmo', * FROM stations WHERE wmo_id IS NULL
)
