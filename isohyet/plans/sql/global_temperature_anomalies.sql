WITH anomalies AS (
    SELECT *, mean_value - avg(mean_value) OVER same_month AS anomaly
    FROM monthly_means
    WHERE element = 'TMAX' AND n_days >= 20
    WINDOW same_month AS (PARTITION BY station_id, obs_month)
    QUALIFY count(*) OVER same_month >= 3
), cells AS (
    SELECT least(5 * floor(latitude / 5), 85) AS south, least(floor(longitude / 5), 35) AS west,
           obs_year, obs_month, count(*) AS n_stations, avg(anomaly) AS anomaly
    FROM anomalies JOIN sites USING (station_id)
    GROUP BY ALL
)
SELECT region, obs_year, obs_month, count(*) AS n_cells, sum(n_stations)::BIGINT AS n_stations,
       sum(area * anomaly) / sum(area) AS anomaly
FROM (
    SELECT *, sin(radians(south + 5)) - sin(radians(south)) AS area,
           unnest(['world', if(south < 0, 'south', 'north')]) AS region
    FROM cells
)
GROUP BY ALL
