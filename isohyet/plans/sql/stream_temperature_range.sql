WITH standing AS (SELECT * FROM newest_messages WHERE NOT withdrawn AND isfinite(value))
SELECT station_id, obs_date, high.value AS tmax, low.value AS tmin,
       high.value - low.value AS temperature_range
FROM standing high JOIN standing low USING (station_id, obs_date)
WHERE high.element = 'TMAX' AND low.element = 'TMIN'
