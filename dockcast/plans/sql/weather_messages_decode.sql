SELECT message_id, instant AS date, hour_data, temperature, wind,
       CAST(epoch(date_trunc('second', instant)) AS BIGINT) AS epoch_seconds,
       strftime(instant, '%Y-%m-%d') AS date_only
FROM weather_topic
