SELECT file_year, line,
       CASE WHEN len(f) <> 8 THEN 'field_count'
            WHEN NOT regexp_full_match(f[1], '[A-Z0-9]{11}') THEN 'station_id'
            WHEN NOT regexp_full_match(f[2], '[0-9]{8}') OR f[2] < '0001'
                 OR try_cast(f[2][1:4] || '-' || f[2][5:6] || '-' || f[2][7:8] AS DATE) IS NULL
                 THEN 'date'
            WHEN NOT regexp_full_match(f[3], '[A-Z0-9]{4}') THEN 'element'
            WHEN NOT regexp_full_match(f[4], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *') THEN 'value'
       END AS reason
FROM (SELECT *, string_split(line, ',') AS f FROM daily_lines WHERE trim(line, ' ') <> '')
WHERE reason IS NOT NULL
