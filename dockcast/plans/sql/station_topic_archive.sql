SELECT CASE WHEN duedate IS NULL OR stationcode IS NULL THEN 'quarantine'
            ELSE strftime(duedate, '%Y-%m-%d') END AS destination,
       count(*) AS messages,
       count(DISTINCT stationcode) AS stations,
       CAST(sum(numbikesavailable) AS BIGINT) AS bikes
FROM station_topic
GROUP BY ALL
