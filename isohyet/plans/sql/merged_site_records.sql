WITH RECURSIVE links AS MATERIALIZED (
    SELECT station_a, station_b FROM site_pairs WHERE compared_m <= 1000
), reached AS (
    SELECT station_id, station_id AS member FROM sites
    UNION
    SELECT station_id, station_b FROM reached JOIN links ON member = station_a
), offers AS (
    SELECT *, coalesce(least_member, station_id) AS place_id,
           count(*) OVER (PARTITION BY station_id, element) AS record_days
    FROM day_values
    LEFT JOIN (SELECT station_id, min(member) AS least_member FROM reached GROUP BY station_id)
        USING (station_id)
)
SELECT place_id, element, obs_date,
       first(value ORDER BY record_days DESC, station_id) AS value,
       first(station_id ORDER BY record_days DESC, station_id) AS station_id,
       count(*) AS n_stations
FROM offers GROUP BY place_id, element, obs_date
