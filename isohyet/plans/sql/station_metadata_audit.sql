SELECT * FROM (
    SELECT station_id, 'repeated_id' AS problem
    FROM stations GROUP BY station_id HAVING count(*) > 1
    UNION SELECT station_id, 'bad_position' FROM stations
          WHERE latitude IS NULL OR longitude IS NULL OR abs(latitude) > 90 OR abs(longitude) > 180
    UNION SELECT station_id, 'unknown_country'
          FROM stations ANTI JOIN countries ON station_id[1:2] = country_code
    UNION SELECT station_id, 'unknown_state'
          FROM stations ANTI JOIN states USING (state_code) WHERE state_code IS NOT NULL
    UNION SELECT station_id, 'no_inventory' FROM stations ANTI JOIN inventory USING (station_id)
    UNION SELECT station_id, 'not_listed' FROM inventory ANTI JOIN stations USING (station_id)
    UNION SELECT station_id, 'bad_years' FROM inventory
          WHERE first_year IS NULL OR last_year IS NULL OR first_year > last_year
)
WHERE station_id IS NOT NULL
