WITH heat AS (SELECT * FROM day_values WHERE element = 'TMAX')
SELECT d.station_id, d.obs_date, d.value AS record_value, max(h.value) AS previous_value,
       arg_min(h.obs_date, (-h.value, h.obs_date)) AS previous_date
FROM heat d
JOIN heat h ON d.station_id = h.station_id AND month(d.obs_date) = month(h.obs_date)
           AND h.obs_date < d.obs_date
GROUP BY d.station_id, d.obs_date, d.value
HAVING count(*) >= 30 AND d.value > max(h.value)
