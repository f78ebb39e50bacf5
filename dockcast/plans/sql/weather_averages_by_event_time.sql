SELECT time_bucket(INTERVAL 5 MINUTE, event_time) - back AS window_start,
       time_bucket(INTERVAL 5 MINUTE, event_time) - back + INTERVAL 10 MINUTE AS window_end,
       CAST(event_time AS DATE) AS meteo_date,
       count(*) AS messages, avg(temperature) AS avg_temperature, avg(wind) AS avg_wind
FROM weather_topic, slides
WHERE event_time IS NOT NULL
GROUP BY ALL
