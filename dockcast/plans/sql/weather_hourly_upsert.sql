SELECT date_trunc('hour', event_time) AS hour_start, message_id, temperature, wind,
       count(*) OVER (PARTITION BY hour_start) AS messages
FROM weather_topic
WHERE event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY received_at DESC, message_id DESC) = 1
