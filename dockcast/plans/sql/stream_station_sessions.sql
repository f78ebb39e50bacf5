WITH marked AS (
    SELECT stationcode, duedate, numbikesavailable,
           CASE WHEN duedate <= lag(duedate) OVER (PARTITION BY stationcode ORDER BY duedate)
                                + INTERVAL 2 HOUR
                THEN 0 ELSE 1 END AS starts
    FROM station_topic
    WHERE stationcode IS NOT NULL AND duedate IS NOT NULL
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY stationcode ORDER BY duedate) AS stretch FROM marked
)
SELECT stationcode, min(duedate) AS first_duedate, max(duedate) AS last_duedate,
       count(*) AS messages,
       min(numbikesavailable) AS min_bikes, max(numbikesavailable) AS max_bikes
FROM numbered
GROUP BY stationcode, stretch
