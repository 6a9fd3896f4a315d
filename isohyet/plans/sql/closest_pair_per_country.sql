SELECT station_a[1:2] AS country_code, station_a, station_b, distance_m
FROM site_pairs
WHERE station_a[1:2] = station_b[1:2] AND station_a < station_b AND compared_m > 0
QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY compared_m, station_a, station_b) = 1
