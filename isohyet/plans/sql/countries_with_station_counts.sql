SELECT *, (SELECT count(*) FROM (SELECT DISTINCT * FROM stations)
           WHERE station_id[1:2] = country_code) AS n_stations
FROM countries
