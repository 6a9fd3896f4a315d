SELECT station_id, element, obs_year, count(*) AS n_days,
       count(*) / (make_date(obs_year + 1, 1, 1) - make_date(obs_year, 1, 1)) AS completeness,
       coalesce(max(gap), 0)::INT AS longest_gap
FROM (
    SELECT *, year(obs_date)::INT AS obs_year,
           obs_date - lag(obs_date) OVER (
               PARTITION BY station_id, element, year(obs_date) ORDER BY obs_date) - 1 AS gap
    FROM (SELECT DISTINCT station_id, element, obs_date FROM measured
          WHERE element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN'))
)
GROUP BY station_id, element, obs_year
