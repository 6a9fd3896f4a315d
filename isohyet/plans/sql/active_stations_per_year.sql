SELECT obs_year::INT AS obs_year, count(DISTINCT station_id) AS n_active,
       count(DISTINCT station_id) FILTER (obs_year IN (first_year, last_year)) AS n_boundary
FROM (
    SELECT *, unnest(generate_series(first_year, last_year)) AS obs_year
    FROM inventory
    WHERE station_id IS NOT NULL AND first_year <= last_year
)
GROUP BY obs_year
