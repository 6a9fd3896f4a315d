SELECT (row_number() OVER (ORDER BY compared_m, station_a, station_b))::INT AS place,
       station_a, station_b, distance_m, station_a[1:2] = station_b[1:2] AS same_country
FROM site_pairs
WHERE station_a < station_b AND compared_m > 0
QUALIFY place <= 100
