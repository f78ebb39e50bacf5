SELECT window_start, window_end, CAST(date AS DATE) AS meteo_date, avg_temperature, avg_wind
FROM topic_averages
