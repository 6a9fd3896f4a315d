SELECT station_id, station_b AS reference_id, distance_m
FROM sites
LEFT JOIN (
    SELECT * FROM site_pairs
    WHERE station_b IN (SELECT station_id FROM stations WHERE gsn_flag = 'GSN')
    QUALIFY row_number() OVER (PARTITION BY station_a ORDER BY compared_m, station_b) = 1
) ON station_id = station_a
