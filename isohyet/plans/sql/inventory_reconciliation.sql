WITH listed AS (
    SELECT station_id, element, min(first_year) AS listed_first, max(last_year) AS listed_last
    FROM inventory WHERE station_id IS NOT NULL AND element IS NOT NULL GROUP BY ALL
), observed AS (
    SELECT station_id, element,
           min(year(obs_date))::INT AS observed_first, max(year(obs_date))::INT AS observed_last
    FROM daily WHERE station_id IS NOT NULL AND element IS NOT NULL AND obs_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE WHEN listed.station_id IS NULL THEN 'unlisted'
               WHEN observed.station_id IS NULL THEN 'unobserved'
               WHEN listed_first <= observed_first AND observed_last <= listed_last THEN 'covered'
               ELSE 'outside' END AS status
FROM listed FULL JOIN observed USING (station_id, element)
