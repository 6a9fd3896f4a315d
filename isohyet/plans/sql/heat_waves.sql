WITH heat AS (
    SELECT * FROM day_values WHERE element = 'TMAX'
), thresholds AS (
    SELECT station_id, list(value ORDER BY value)[(9 * count(*) + 9) // 10] AS threshold
    FROM heat GROUP BY station_id HAVING count(*) >= 100
), hot AS (
    SELECT *,
           obs_date - (row_number() OVER (PARTITION BY station_id ORDER BY obs_date))::INT AS wave
    FROM heat JOIN thresholds USING (station_id) WHERE value > threshold
)
SELECT station_id, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*) AS n_days,
       max(value) AS peak_value, threshold
FROM hot
GROUP BY station_id, wave, threshold
HAVING n_days >= 3
