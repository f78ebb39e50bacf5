WITH bike_days AS (
    SELECT CAST(local_clock AS DATE) AS local_day, count(*) AS updates,
           count(DISTINCT stationcode) AS stations, avg(numbikesavailable) AS avg_bikes,
           avg(CAST(numbikesavailable = 0 AS INTEGER)) AS empty_share
    FROM paris_updates
    WHERE numbikesavailable IS NOT NULL
    GROUP BY ALL
),
weather_days AS (
    SELECT CAST(timezone('Europe/Paris', timezone('UTC', hour_start)) AS DATE) AS local_day,
           count(*) AS weather_hours, min(temperature) AS min_temperature,
           avg(temperature) AS avg_temperature, max(temperature) AS max_temperature,
           avg(wind) AS avg_wind, count(*) FILTER (wet) AS wet_hours
    FROM hours
    GROUP BY ALL
)
SELECT * REPLACE (coalesce(updates, 0) AS updates, coalesce(stations, 0) AS stations,
                  coalesce(weather_hours, 0) AS weather_hours, coalesce(wet_hours, 0) AS wet_hours)
FROM bike_days FULL JOIN weather_days USING (local_day)
