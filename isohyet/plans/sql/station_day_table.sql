SELECT station_id, obs_date,
       max(value) FILTER (element = 'PRCP') AS prcp,
       max(value) FILTER (element = 'SNOW') AS snow,
       max(value) FILTER (element = 'SNWD') AS snwd,
       max(value) FILTER (element = 'TMAX') AS tmax,
       max(value) FILTER (element = 'TMIN') AS tmin
FROM day_values
GROUP BY ALL
