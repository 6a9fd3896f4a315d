WITH near AS MATERIALIZED (
    SELECT * FROM site_pairs WHERE compared_m <= 20000 AND station_a < station_b
), heat AS (SELECT * FROM day_values WHERE element = 'TMAX')
SELECT station_a, station_b, count(*) AS n_days, avg(a.value - b.value) AS mean_difference,
       CASE WHEN count(DISTINCT a.value) > 1 AND count(DISTINCT b.value) > 1
            THEN corr(a.value, b.value) END AS correlation
FROM near
JOIN heat a ON a.station_id = station_a
JOIN heat b ON b.station_id = station_b AND b.obs_date = a.obs_date
GROUP BY station_a, station_b
HAVING n_days >= 30
