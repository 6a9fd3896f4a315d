WITH near AS MATERIALIZED (SELECT * FROM site_pairs WHERE compared_m <= 20000),
heat AS (SELECT * FROM day_values WHERE element = 'TMAX')
SELECT a.station_id, a.obs_date, a.value AS tmax,
       median(b.value) AS neighbour_median, count(*) AS n_neighbours
FROM near
JOIN heat a ON a.station_id = station_a
JOIN heat b ON b.station_id = station_b AND b.obs_date = a.obs_date
GROUP BY a.station_id, a.obs_date, a.value
HAVING n_neighbours >= 2 AND abs(a.value - neighbour_median) > 80
