WITH alone AS (
    SELECT DISTINCT *, element IN ('TMAX', 'TMIN') AS is_temperature,
           CASE WHEN station_id IS NULL OR obs_date IS NULL OR value IS NULL
                     OR NOT isfinite(value) OR value = -9999 THEN 'incomplete'
                WHEN quality_flag IS NOT NULL THEN 'flagged'
                WHEN if(is_temperature, value < -900 OR value > 600, value < 0) THEN 'range'
           END AS own_fault
    FROM daily WHERE element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN')
), around AS (
    SELECT station_id, element, obs_date + step AS obs_date, min(value) AS low, max(value) AS high
    FROM alone, (VALUES (-1), (1)) steps(step)
    WHERE own_fault IS NULL AND is_temperature
    GROUP BY ALL HAVING count(DISTINCT step) = 2
), despiked AS (
    SELECT alone.*,
           coalesce(own_fault, if(value - high > 150 OR low - value > 150, 'spike', NULL)) AS fault
    FROM alone LEFT JOIN around USING (station_id, element, obs_date)
), judged AS (
    SELECT *, is_temperature
              AND min(value) FILTER (fault IS NULL AND element = 'TMIN') OVER same_day
                > max(value) FILTER (fault IS NULL AND element = 'TMAX') OVER same_day AS inverted
    FROM despiked WINDOW same_day AS (PARTITION BY station_id, obs_date)
)
SELECT * EXCLUDE (is_temperature, own_fault, fault, inverted), coalesce(fault, 'inverted') AS reason
FROM judged WHERE fault IS NOT NULL OR inverted
