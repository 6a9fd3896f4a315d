WITH rain AS (
    SELECT station_id, value, year(obs_date)::INT AS obs_year, station_id[1:2] AS country_code,
           (SELECT min(state_code) FROM stations s WHERE s.station_id = d.station_id) AS state_code
    FROM (SELECT DISTINCT * FROM measured WHERE element = 'PRCP') d
)
SELECT 'state' AS level, obs_year, country_code, state_code,
       count(DISTINCT station_id) AS n_stations, count(*) AS n_values, avg(value) AS mean_value
FROM rain GROUP BY obs_year, country_code, state_code
UNION ALL
SELECT 'country', obs_year, country_code, NULL, count(DISTINCT station_id), count(*), avg(value)
FROM rain GROUP BY obs_year, country_code
UNION ALL
SELECT 'world', obs_year, NULL, NULL, count(DISTINCT station_id), count(*), avg(value)
FROM rain GROUP BY obs_year
