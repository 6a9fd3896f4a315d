SELECT sent_date, station_id[1:2] AS country_code, count(*) AS n_messages,
       count(*) FILTER (withdrawn) AS n_withdrawn,
       count(*) FILTER (sent_date - obs_date > 7) AS n_late,
       max(sent_date - obs_date)::INT AS max_delay_days
FROM messages
GROUP BY ALL
