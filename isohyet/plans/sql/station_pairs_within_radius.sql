SELECT station_a, station_b, distance_m
FROM site_pairs
WHERE station_a < station_b AND compared_m <= 10000
