SELECT station_id, count(*) AS n_observations,
       min(obs_date) AS first_date, max(obs_date) AS last_date
FROM daily ANTI JOIN stations USING (station_id)
GROUP BY station_id
