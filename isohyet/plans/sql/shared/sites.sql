SELECT station_id, latitude, longitude
FROM stations
WHERE station_id IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY latitude, longitude) = 1
