SELECT station_id, count(*) AS n_years, avg(maximum) AS mean_maximum,
       avg(maximum) - stddev_samp(maximum) * sqrt(6) / pi() * (0.5772156649 + ln(-ln(1 - 1 / 10)))
           AS level_10,
       avg(maximum) - stddev_samp(maximum) * sqrt(6) / pi() * (0.5772156649 + ln(-ln(1 - 1 / 50)))
           AS level_50
FROM (
    SELECT station_id, max(value) AS maximum
    FROM day_values WHERE element = 'PRCP'
    GROUP BY station_id, year(obs_date) HAVING count(*) >= 300
)
GROUP BY station_id
HAVING n_years >= 5
