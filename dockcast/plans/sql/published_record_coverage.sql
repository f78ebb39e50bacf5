SELECT CAST(duedate AS DATE) AS day,
       count(*) AS landed_records,
       count(DISTINCT stationcode) AS landed_stations,
       avg(numbikesavailable) AS landed_avg_bikes,
       count(*) FILTER (number = 10) AS published_records,
       count(DISTINCT stationcode) FILTER (number = 10) AS published_stations,
       avg(numbikesavailable) FILTER (number = 10) AS published_avg_bikes
FROM station_records
WHERE duedate IS NOT NULL AND stationcode IS NOT NULL
GROUP BY ALL
