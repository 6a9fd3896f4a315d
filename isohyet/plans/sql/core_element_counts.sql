SELECT element, count(*) AS n_observations
FROM (SELECT DISTINCT * FROM daily WHERE element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN'))
GROUP BY element
