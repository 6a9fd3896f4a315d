SELECT *, (SELECT count(station_id) FROM stations s
           WHERE s.state_code = states.state_code) AS n_stations
FROM states
