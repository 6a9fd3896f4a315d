SELECT nullif(fields[1], '') AS station_id,
       CASE WHEN regexp_full_match(fields[2], '[0-9]{8}') AND fields[2] >= '0001'
            THEN try_cast(fields[2][1:4] || '-' || fields[2][5:6] || '-' || fields[2][7:8] AS DATE)
       END AS obs_date,
       nullif(fields[3], '') AS element,
       CASE WHEN regexp_full_match(fields[4], ' *[+-]?[0-9.]+ *')
            THEN try_cast(fields[4] AS DOUBLE) END AS value,
       nullif(fields[5], '') AS measurement_flag,
       nullif(fields[6], '') AS quality_flag,
       nullif(fields[7], '') AS source_flag,
       nullif(fields[8], '') AS obs_time
FROM (SELECT string_split(line, ',') AS fields FROM daily_lines WHERE trim(line, ' ') <> '')
