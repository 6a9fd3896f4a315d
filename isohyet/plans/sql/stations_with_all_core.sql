SELECT station_id, count(DISTINCT element) AS n_distinct_core
FROM inventory
WHERE station_id IS NOT NULL AND element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN')
GROUP BY station_id
HAVING count(*) = 5
