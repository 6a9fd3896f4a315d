SELECT nullif(trim(substr(line, 1, 2), ' '), '') AS state_code,
       nullif(trim(substr(line, 4, 47), ' '), '') AS state_name
FROM state_lines
