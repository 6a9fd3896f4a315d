WITH near AS MATERIALIZED (SELECT * FROM site_pairs WHERE compared_m <= 20000),
heat AS (
    SELECT *, lead(obs_date) OVER (PARTITION BY station_id ORDER BY obs_date) - obs_date AS step
    FROM day_values WHERE element = 'TMAX'
), gaps AS (
    SELECT station_id, obs_date + unnest(range(1, step))::INT AS obs_date
    FROM heat WHERE step BETWEEN 2 AND 15
)
SELECT g.station_id, g.obs_date,
       sum(value / pow(greatest(distance_m, 100), 2)) / sum(1 / pow(greatest(distance_m, 100), 2))
           AS estimate,
       count(*) AS n_neighbours
FROM gaps g
JOIN near ON station_a = g.station_id
JOIN heat h ON h.station_id = station_b AND h.obs_date = g.obs_date
GROUP BY g.station_id, g.obs_date
