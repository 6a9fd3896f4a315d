WITH records AS (
    SELECT station_id, element, month(obs_date) AS obs_month,
           if(element = 'TMIN', min(value), max(value)) AS record_value
    FROM day_values WHERE element IN ('TMAX', 'TMIN', 'PRCP')
    GROUP BY station_id, element, obs_month
)
SELECT feed_id, station_id, obs_date, element, value, record_value
FROM messages JOIN records USING (station_id, element)
WHERE month(obs_date) = obs_month AND NOT withdrawn AND isfinite(value) AND quality_flag IS NULL
  AND if(element = 'TMIN', value < record_value, value > record_value)
