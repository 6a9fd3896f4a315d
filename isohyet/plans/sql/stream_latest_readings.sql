SELECT station_id, element, obs_date, if(withdrawn, NULL, value) AS value, withdrawn, feed_id
FROM newest_messages
QUALIFY obs_date = max(obs_date) OVER (PARTITION BY station_id, element)
