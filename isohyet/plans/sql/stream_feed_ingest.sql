SELECT * EXCLUDE (sent_date) REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at),
       station_id[1:2] AS country_code,
       EXISTS (SELECT 1 FROM stations s WHERE s.station_id = messages.station_id) AS listed
FROM messages
