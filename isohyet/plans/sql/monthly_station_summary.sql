SELECT station_id, year(obs_date)::INT AS obs_year, month(obs_date)::INT AS obs_month,
       count(*) FILTER (element = 'TMAX') AS tmax_days,
       count(*) FILTER (element = 'TMIN') AS tmin_days,
       count(*) FILTER (element = 'PRCP') AS prcp_days,
       avg(value) FILTER (element = 'TMAX') AS mean_tmax,
       avg(value) FILTER (element = 'TMIN') AS mean_tmin,
       sum(value) FILTER (element = 'PRCP') AS total_prcp
FROM day_values
WHERE element IN ('TMAX', 'TMIN', 'PRCP')
GROUP BY ALL
