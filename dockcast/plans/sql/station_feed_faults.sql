WITH marked AS (
    SELECT stationcode, duedate, lag(duedate) OVER station AS previous_at,
           CASE WHEN numbikesavailable = lag(numbikesavailable) OVER station
                 AND duedate <= previous_at + INTERVAL 3 HOUR
                THEN 0 ELSE 1 END AS starts
    FROM updates
    WHERE numbikesavailable IS NOT NULL
    WINDOW station AS (PARTITION BY stationcode ORDER BY duedate)
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY stationcode ORDER BY duedate) AS run FROM marked
)
SELECT stationcode, 'frozen' AS fault, min(duedate) AS started_at, max(duedate) AS ended_at,
       count(*) AS updates
FROM numbered
GROUP BY stationcode, run
HAVING max(duedate) >= min(duedate) + INTERVAL 24 HOUR
UNION ALL
SELECT stationcode, 'silent', previous_at, duedate, 2
FROM marked
WHERE duedate > previous_at + INTERVAL 3 HOUR
