SELECT *, NULL::BIGINT AS feed_id
FROM daily ANTI JOIN newest_messages USING (station_id, obs_date, element)
UNION ALL BY NAME
SELECT * EXCLUDE (sent_at, withdrawn) FROM newest_messages WHERE NOT withdrawn
