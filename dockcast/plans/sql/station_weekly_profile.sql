SELECT stationcode, CAST(isodow(local_clock) AS INTEGER) AS weekday,
       CAST(hour(local_clock) AS INTEGER) AS local_hour,
       count(*) AS updates, avg(occupancy) AS avg_occupancy,
       median(CAST(numbikesavailable AS DOUBLE)) AS median_bikes,
       avg(CAST(numbikesavailable = 0 AS INTEGER)) AS empty_share
FROM updates
WHERE occupancy IS NOT NULL
GROUP BY ALL
