SELECT 'country' AS kind, country_name AS place_name, count(station_id) AS n_stations
FROM (SELECT DISTINCT * FROM stations LEFT JOIN countries ON station_id[1:2] = country_code)
GROUP BY country_name
UNION ALL
SELECT 'state', state_name, count(station_id)
FROM stations LEFT JOIN states USING (state_code)
GROUP BY state_name
