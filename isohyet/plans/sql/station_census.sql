SELECT count(*) AS n_stations,
       count(*) FILTER (wmo_id IS NULL) AS n_without_wmo,
       count(*) FILTER (longitude < 0) AS n_west,
       (SELECT count(DISTINCT station_id) FROM inventory WHERE 2017 IN (first_year, last_year))
           AS n_active_2017,
       (SELECT count(station_id) FROM (
            SELECT station_id FROM inventory
            WHERE element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN')
            GROUP BY station_id HAVING count(*) = 5)) AS n_all_core
FROM stations
