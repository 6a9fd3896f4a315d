SELECT station_id, obs_date, element,
       CASE WHEN element = 'TMIN' THEN min(value) ELSE max(value) END AS value
FROM measured
WHERE quality_flag IS NULL AND element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN')
GROUP BY station_id, obs_date, element
