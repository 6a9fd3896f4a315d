SELECT station_id[1:2] AS country_code, year(obs_date)::INT AS obs_year,
       count(value) AS n_values, avg(value) AS mean_value
FROM (SELECT DISTINCT * EXCLUDE (feed_id, sent_at) FROM daily_feed
      WHERE element = 'PRCP' AND NOT withdrawn)
GROUP BY ALL
