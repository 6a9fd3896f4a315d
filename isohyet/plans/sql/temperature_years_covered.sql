SELECT *, count(obs_year) OVER () AS n_years, (sum(n_observations) OVER ())::BIGINT AS n_total
FROM (
    SELECT year(obs_date)::INT AS obs_year, count(*) AS n_observations
    FROM (SELECT DISTINCT * FROM daily WHERE element IN ('TMAX', 'TMIN') AND station_id LIKE 'NZ%')
    GROUP BY ALL
)
