WITH nights AS (
    SELECT *, if(station_id IN (SELECT station_id FROM stations WHERE latitude < 0),
                 obs_date - INTERVAL 6 MONTH, obs_date) AS northern_date
    FROM day_values WHERE element = 'TMIN'
)
SELECT station_id, year(northern_date)::INT AS season_year, count(*) AS n_days,
       max(obs_date) FILTER (value < 0 AND month(northern_date) <= 6) AS spring_frost,
       min(obs_date) FILTER (value < 0 AND month(northern_date) > 6) AS autumn_frost,
       (autumn_frost - spring_frost - 1)::INT AS frost_free_days
FROM nights
GROUP BY station_id, season_year
HAVING n_days >= 300
