SELECT station_id, obs_date, element, count(*) AS n_rows, count(DISTINCT value) AS n_values,
       count(DISTINCT source_flag) AS n_sources, min(value) AS min_value, max(value) AS max_value
FROM measured
WHERE element IS NOT NULL
GROUP BY ALL
HAVING n_values > 1
