SELECT DISTINCT s.*, s.station_id[1:2] AS country_code, country_name, state_name,
       first_year, last_year, n_elements, n_core, n_elements - n_core AS n_other
FROM stations s
LEFT JOIN countries c ON s.station_id[1:2] = c.country_code
LEFT JOIN states t ON s.state_code = t.state_code
LEFT JOIN (
    SELECT station_id, min(first_year) AS first_year, max(last_year) AS last_year,
           count(element) AS n_elements,
           count(*) FILTER (element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN')) AS n_core
    FROM inventory GROUP BY station_id
) i ON s.station_id = i.station_id
