SELECT station_id, count(element) AS n_elements FROM inventory GROUP BY station_id
