SELECT whole_m AS distance_m, count(*) AS n_pairs
FROM (SELECT *, round(distance_m)::BIGINT AS whole_m FROM site_pairs)
WHERE station_a LIKE 'NZ%' AND station_b LIKE 'NZ%' AND station_a < station_b AND whole_m > 0
GROUP BY whole_m
