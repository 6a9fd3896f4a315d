SELECT 'north' AS side, count(*) AS n_stations FROM stations WHERE latitude > 0
UNION ALL SELECT 'south', count(*) FROM stations WHERE latitude < 0
UNION ALL SELECT 'east', count(*) FROM stations WHERE longitude > 0
UNION ALL SELECT 'west', count(*) FROM stations WHERE longitude < 0
