SELECT * FROM stations WHERE gsn_flag = 'GSN'
