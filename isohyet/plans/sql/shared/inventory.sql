SELECT station_id,
       CASE WHEN regexp_full_match(latitude, '[+-]?[0-9.]+')
            THEN try_cast(latitude AS DOUBLE) END AS latitude,
       CASE WHEN regexp_full_match(longitude, '[+-]?[0-9.]+')
            THEN try_cast(longitude AS DOUBLE) END AS longitude,
       element,
       CASE WHEN regexp_full_match(first_year, '[0-9]+')
            THEN try_cast(first_year AS INT) END AS first_year,
       CASE WHEN regexp_full_match(last_year, '[0-9]+')
            THEN try_cast(last_year AS INT) END AS last_year
FROM (
    SELECT nullif(trim(substr(line, 1, 11), ' '), '') AS station_id,
           trim(substr(line, 13, 8), ' ') AS latitude,
           trim(substr(line, 22, 9), ' ') AS longitude,
           nullif(trim(substr(line, 32, 4), ' '), '') AS element,
           trim(substr(line, 37, 4), ' ') AS first_year,
           trim(substr(line, 42, 4), ' ') AS last_year
    FROM inventory_lines
)
