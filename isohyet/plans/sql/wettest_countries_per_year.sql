WITH means AS (
    SELECT year(obs_date)::INT AS obs_year, station_id[1:2] AS country_code,
           count(*) AS n_values, avg(value) AS mean_value
    FROM (SELECT DISTINCT * FROM measured WHERE element = 'PRCP')
    GROUP BY ALL
)
SELECT obs_year,
       (row_number() OVER (
           PARTITION BY obs_year ORDER BY round(mean_value, 6) DESC, country_code))::INT AS place,
       country_code,
       (SELECT min(country_name) FROM countries c WHERE c.country_code = means.country_code)
           AS country_name,
       n_values, mean_value
FROM means
QUALIFY place <= 10
