SELECT *, DATE '1970-01-01' + floor(epoch_us(sent_at) / 86400e6)::INT AS sent_date
FROM (SELECT DISTINCT * FROM daily_feed)
