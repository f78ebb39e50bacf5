WITH distinct_readings AS (
    SELECT DISTINCT date_trunc('hour', duedate) AS hour_start,
                    stationcode, duedate, numbikesavailable
    FROM station_topic
    WHERE nom_arrondissement_communes = 'Paris'
      AND stationcode IS NOT NULL AND numbikesavailable IS NOT NULL
),
newest_weather AS (
    SELECT date_trunc('hour', event_time) AS hour_start, temperature, wind
    FROM weather_topic
    QUALIFY row_number() OVER (PARTITION BY hour_start
                               ORDER BY received_at DESC, message_id DESC) = 1
)
SELECT hour_start, count(*) AS readings, avg(numbikesavailable) AS avg_bikes, temperature, wind
FROM distinct_readings JOIN newest_weather USING (hour_start)
GROUP BY ALL
