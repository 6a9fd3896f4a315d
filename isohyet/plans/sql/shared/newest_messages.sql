SELECT *
FROM daily_feed
WHERE station_id IS NOT NULL AND obs_date IS NOT NULL AND element IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station_id, obs_date, element ORDER BY sent_at DESC, feed_id DESC) = 1
