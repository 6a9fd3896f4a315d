SELECT a.station_id AS station_a, b.station_id AS station_b,
       2 * 6371000 * asin(sqrt(least(1,
           pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_m,
       round(distance_m, 3) AS compared_m
FROM sites a JOIN sites b ON a.station_id <> b.station_id
