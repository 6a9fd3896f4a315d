SELECT station_id, element, obs_month,
       count(*) AS n_years, avg(mean_value) AS normal, stddev_samp(mean_value) AS spread
FROM monthly_means
WHERE element IN ('TMAX', 'TMIN', 'PRCP') AND n_days >= 20
GROUP BY ALL
HAVING n_years >= 3
