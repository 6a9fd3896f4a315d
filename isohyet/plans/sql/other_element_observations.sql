SELECT DISTINCT * FROM daily WHERE element NOT IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN')
