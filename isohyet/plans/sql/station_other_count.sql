SELECT station_id, count(*) AS n_other
FROM (SELECT DISTINCT * FROM inventory)
WHERE element NOT IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN')
GROUP BY station_id
