SELECT station_id,
       CASE WHEN station_id IN (SELECT station_id FROM stations WHERE latitude < 0)
            THEN year(obs_date) ELSE year(obs_date - INTERVAL 6 MONTH) END::INT AS season_year,
       min(obs_date) AS first_date, max(obs_date) AS last_date,
       count(*) AS n_snow_days, max(value) AS max_depth
FROM day_values
WHERE element = 'SNWD' AND value > 0
GROUP BY station_id, season_year
