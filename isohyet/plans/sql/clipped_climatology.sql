WITH RECURSIVE readings AS (
    SELECT station_id, element, month(obs_date)::INT AS obs_month, value,
           count(*) OVER (PARTITION BY station_id, element, month(obs_date)) AS n_values
    FROM (SELECT DISTINCT * FROM measured WHERE element IN ('TMAX', 'TMIN'))
    QUALIFY n_values >= 30
), passes AS (
    SELECT *, 0 AS pass FROM readings
    UNION ALL
    SELECT station_id, element, obs_month, value, n_values, pass + 1
    FROM (
        SELECT *,
               abs(value - avg(value) OVER w) > 3 * stddev_samp(value) OVER w + 0.000001 AS extreme
        FROM passes WINDOW w AS (PARTITION BY station_id, element, obs_month)
    )
    QUALIFY bool_or(extreme) OVER (PARTITION BY station_id, element, obs_month) AND NOT extreme
)
SELECT station_id, element, obs_month, count(*) AS n_kept, max(n_values) - count(*) AS n_removed,
       avg(value) AS mean_value, stddev_samp(value) AS spread
FROM (SELECT * FROM passes
      QUALIFY pass = max(pass) OVER (PARTITION BY station_id, element, obs_month))
GROUP BY ALL
