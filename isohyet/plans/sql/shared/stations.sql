SELECT station_id,
       CASE WHEN regexp_full_match(latitude, '[+-]?[0-9.]+')
            THEN try_cast(latitude AS DOUBLE) END AS latitude,
       CASE WHEN regexp_full_match(longitude, '[+-]?[0-9.]+')
            THEN try_cast(longitude AS DOUBLE) END AS longitude,
       CASE WHEN regexp_full_match(elevation, '[+-]?[0-9.]+')
            THEN try_cast(elevation AS DOUBLE) END AS elevation,
       state_code, station_name, gsn_flag, hcn_crn_flag, wmo_id
FROM (
    SELECT nullif(trim(substr(line, 1, 11), ' '), '') AS station_id,
           trim(substr(line, 13, 8), ' ') AS latitude,
           trim(substr(line, 22, 9), ' ') AS longitude,
           trim(substr(line, 32, 6), ' ') AS elevation,
           nullif(trim(substr(line, 39, 2), ' '), '') AS state_code,
           nullif(trim(substr(line, 42, 30), ' '), '') AS station_name,
           nullif(trim(substr(line, 73, 3), ' '), '') AS gsn_flag,
           nullif(trim(substr(line, 77, 3), ' '), '') AS hcn_crn_flag,
           nullif(trim(substr(line, 81, 5), ' '), '') AS wmo_id
    FROM station_lines
)
