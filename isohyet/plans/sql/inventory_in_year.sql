SELECT *, coalesce(2017 IN (first_year, last_year), false) AS at_boundary,
       coalesce(2017 BETWEEN first_year AND last_year, false) AS in_span
FROM inventory
WHERE at_boundary OR in_span
