SELECT window_start, window_end, windowed_readings.date, count(*) AS pairs,
       CAST(sum(numbikesavailable) AS BIGINT) AS total_bikes_available,
       avg(temperature) AS avg_temperature, avg(wind) AS avg_wind
FROM windowed_readings JOIN observations ON duedate = observations.date
WHERE nom_arrondissement_communes = 'Paris'
GROUP BY ALL
