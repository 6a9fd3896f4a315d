WITH silences AS (
    SELECT station_id, epoch_us(sent_at) AS micros,
           micros - lag(micros) OVER (PARTITION BY station_id ORDER BY micros) AS silence
    FROM messages WHERE station_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (silence > 48 * 3600e6)
                  OVER (PARTITION BY station_id ORDER BY micros) AS session
    FROM silences
)
SELECT station_id, make_timestamp(min(micros)) AS first_sent,
       make_timestamp(max(micros)) AS last_sent, count(*) AS n_messages
FROM numbered
GROUP BY station_id, session
