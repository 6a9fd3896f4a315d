WITH complete AS (
    SELECT * FROM monthly_means WHERE element = 'TMAX' AND n_days >= 20
), normals AS (
    SELECT station_id, obs_month, avg(mean_value) AS normal
    FROM complete GROUP BY ALL HAVING count(*) >= 3
)
SELECT least(5 * floor(latitude / 5), 85)::INT AS lat_south,
       least(5 * floor(longitude / 5), 175)::INT AS lon_west,
       obs_year, obs_month, count(*) AS n_stations, avg(mean_value - normal) AS anomaly
FROM complete JOIN normals USING (station_id, obs_month) JOIN sites USING (station_id)
GROUP BY ALL
