SELECT * FROM stations WHERE station_id IN ('NZA00000000', 'UST00000001', 'ZZT99999999')
