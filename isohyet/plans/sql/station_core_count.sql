SELECT station_id, count(*) AS n_core
FROM (SELECT DISTINCT * FROM inventory WHERE element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN'))
GROUP BY station_id
