SELECT station_a, station_b,
       2 * 6371000 * asin(sqrt(least(1, north + east * cos_b))) AS distance_m,
       2 * 6371000 * asin(sqrt(least(1, north + east))) AS one_cosine_m
FROM (
    SELECT a.station_id AS station_a, b.station_id AS station_b,
           pow(sin(radians(b.latitude - a.latitude) / 2), 2) AS north,
           cos(radians(a.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2) AS east,
           cos(radians(b.latitude)) AS cos_b
    FROM sites a JOIN sites b ON a.station_id[1:2] = b.station_id[1:2]
    WHERE a.station_id LIKE 'NZ%'
)
