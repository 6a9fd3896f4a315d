SELECT station_id[1:2] AS country_code, element, obs_year, obs_month,
       count(*) AS n_stations, avg(mean_value) AS mean_value
FROM monthly_means
WHERE element IN ('TMAX', 'TMIN')
GROUP BY ALL
