WITH RECURSIVE links AS MATERIALIZED (
    SELECT station_a, station_b FROM site_pairs WHERE compared_m <= 1000
), reached AS (
    SELECT station_id, station_id AS member FROM sites
    UNION
    SELECT station_id, station_b FROM reached JOIN links ON member = station_a
)
SELECT station_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY station_id
