WITH offsets AS (
    SELECT station_id, 2 * 6371000 * asin(sqrt(least(1,
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS offset_m
    FROM sites a
    JOIN (SELECT DISTINCT station_id, latitude, longitude FROM inventory
          WHERE abs(latitude) <= 90 AND abs(longitude) <= 180) b USING (station_id)
)
SELECT station_id, count(offset_m) AS n_positions, max(offset_m) AS max_offset_m
FROM sites SEMI JOIN inventory USING (station_id) LEFT JOIN offsets USING (station_id)
GROUP BY station_id
