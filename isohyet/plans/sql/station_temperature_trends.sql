SELECT station_id, element, count(*) AS n_months, 10 * sum(x * y) / sum(x * x) AS trend_per_decade
FROM (
    SELECT station_id, element,
           obs_year - avg(obs_year) OVER same_month AS x,
           mean_value - avg(mean_value) OVER same_month AS y
    FROM monthly_means
    WHERE element IN ('TMAX', 'TMIN') AND n_days >= 20
    WINDOW same_month AS (PARTITION BY station_id, element, obs_month)
    QUALIFY count(*) OVER same_month >= 3
)
GROUP BY ALL
