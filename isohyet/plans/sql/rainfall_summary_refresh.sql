WITH corrected AS (
    SELECT * FROM daily ANTI JOIN newest_messages USING (station_id, obs_date, element)
    UNION
    SELECT * EXCLUDE (feed_id, sent_at, withdrawn) FROM newest_messages WHERE NOT withdrawn
), summary AS (
    SELECT station_id[1:2] AS country_code, year(obs_date)::INT AS obs_year,
           count(value) AS n_values, avg(value) AS mean_value
    FROM corrected WHERE element = 'PRCP' GROUP BY ALL
)
SELECT *, EXISTS (SELECT 1 FROM newest_messages WHERE element = 'PRCP'
                  AND station_id[1:2] = country_code AND year(obs_date) = obs_year) AS touched
FROM summary
