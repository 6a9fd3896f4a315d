SELECT station_a AS station_id,
       (row_number() OVER (PARTITION BY station_a ORDER BY compared_m, station_b))::INT AS place,
       station_b AS neighbour_id, distance_m
FROM site_pairs
QUALIFY place <= 5
