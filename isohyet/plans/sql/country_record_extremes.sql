SELECT *,
       (SELECT min(station_name) FROM stations s WHERE s.station_id = r.station_id) AS station_name
FROM (
    SELECT station_id[1:2] AS country_code, element, value AS record_value, station_id, obs_date
    FROM day_values
    QUALIFY row_number() OVER (
        PARTITION BY country_code, element
        ORDER BY if(element = 'TMIN', value, -value), obs_date, station_id) = 1
) r
