SELECT stations.date, CAST(sum(stations.numbikesavailable) AS BIGINT) AS total_bikes_available,
       avg(temperature) AS avg_temperature, avg(wind) AS avg_wind
FROM windowed_paris_elements AS stations JOIN weather_topic USING (instant)
WHERE stations.source = 'station topic'
GROUP BY stations.window_start, stations.date
