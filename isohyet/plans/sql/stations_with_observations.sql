SELECT s.*, s.station_id[1:2] AS country_code, n_elements, n_core, n_elements - n_core AS n_other,
       d.* EXCLUDE (station_id)
FROM stations s
LEFT JOIN (
    SELECT station_id, count(element) AS n_elements,
           count(*) FILTER (element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN')) AS n_core
    FROM inventory GROUP BY station_id
) i ON s.station_id = i.station_id
LEFT JOIN daily d ON s.station_id = d.station_id
