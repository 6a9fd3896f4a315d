SELECT station_id, element, year(obs_date)::INT AS obs_year, month(obs_date)::INT AS obs_month,
       count(*) AS n_days, avg(value) AS mean_value
FROM day_values
GROUP BY ALL
