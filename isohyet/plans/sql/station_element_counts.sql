SELECT station_id, count(element) AS n_elements, count(DISTINCT element) AS n_distinct_elements,
       nullif(count(DISTINCT i)
           FILTER (element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN')), 0) AS n_core,
       nullif(count(DISTINCT i)
           FILTER (element NOT IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN')), 0) AS n_other
FROM inventory i
GROUP BY station_id
