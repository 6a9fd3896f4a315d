WITH dry AS (
    SELECT station_id, obs_date,
           obs_date - (row_number() OVER (PARTITION BY station_id ORDER BY obs_date))::INT AS spell
    FROM day_values WHERE element = 'PRCP' AND value < 10
)
SELECT station_id, count(*) OVER (PARTITION BY station_id) AS n_spells,
       min(obs_date) AS start_date, max(obs_date) AS end_date, count(*) AS n_days
FROM dry
GROUP BY station_id, spell
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY count(*) DESC, min(obs_date)) = 1
