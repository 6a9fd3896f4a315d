SELECT station_id, year(end_date)::INT AS obs_year, total_prcp, end_date
FROM (
    SELECT station_id, obs_date AS end_date, sum(value) OVER five_days AS total_prcp
    FROM day_values
    WHERE element = 'PRCP'
    WINDOW five_days AS (PARTITION BY station_id ORDER BY obs_date RANGE INTERVAL 4 DAY PRECEDING)
    QUALIFY count(*) OVER five_days = 5
)
QUALIFY row_number() OVER (
    PARTITION BY station_id, obs_year ORDER BY round(total_prcp, 6) DESC, end_date) = 1
