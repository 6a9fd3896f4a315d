WITH RECURSIVE kept AS (
    SELECT *, station_id[1:2] AS country_code
    FROM monthly_means
    WHERE element = 'TMAX' AND n_days >= 20
    QUALIFY count(*) OVER (PARTITION BY station_id, obs_month) >= 2
), sweeps AS (
    SELECT country_code, obs_year, 0 AS sweep, count(*) AS n_months, 0::DOUBLE AS signal
    FROM kept GROUP BY country_code, obs_year
    UNION ALL
    SELECT country_code, obs_year, sweep + 1, count(*), avg(mean_value - baseline)
    FROM (
        SELECT *, avg(mean_value - signal) OVER (PARTITION BY station_id, obs_month) AS baseline
        FROM kept JOIN sweeps USING (country_code, obs_year)
        WHERE sweep < 10
    )
    GROUP BY country_code, obs_year, sweep
)
SELECT country_code, obs_year, n_months, signal FROM sweeps WHERE sweep = 10
