SELECT station_id, year(obs_date)::INT AS obs_year, count(*) AS n_days,
       CASE WHEN count(tmin) > 0 THEN count(*) FILTER (tmin < 0) END AS frost_days,
       CASE WHEN count(tmax) > 0 THEN count(*) FILTER (tmax > 250) END AS summer_days,
       CASE WHEN count(prcp) > 0 THEN count(*) FILTER (prcp >= 10) END AS wet_days,
       sum(greatest(0, 18 - (tmax + tmin) / 20))
           FILTER (tmax IS NOT NULL AND tmin IS NOT NULL) AS heating_degree_days
FROM (
    SELECT station_id, obs_date,
           max(value) FILTER (element = 'TMAX') AS tmax,
           max(value) FILTER (element = 'TMIN') AS tmin,
           max(value) FILTER (element = 'PRCP') AS prcp
    FROM day_values WHERE element IN ('TMAX', 'TMIN', 'PRCP') GROUP BY ALL
)
GROUP BY station_id, obs_year
