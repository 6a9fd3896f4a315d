SELECT nullif(trim(substr(line, 1, 2), ' '), '') AS country_code,
       nullif(trim(substr(line, 4, 47), ' '), '') AS country_name
FROM country_lines
