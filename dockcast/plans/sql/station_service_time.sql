WITH held AS (
    SELECT *,
           least(lead(duedate) OVER (PARTITION BY stationcode ORDER BY duedate),
                 duedate + INTERVAL 2 HOUR) AS held_until,
           timezone('UTC', timezone('Europe/Paris', CAST(local_clock AS DATE) + INTERVAL 1 DAY))
               AS midnight
    FROM updates
),
pieces AS (
    SELECT *, CAST(local_clock AS DATE) AS local_day,
           epoch(least(held_until, midnight) - duedate) AS elapsed
    FROM held
    UNION ALL
    SELECT *, CAST(local_clock AS DATE) + 1, epoch(held_until - midnight)
    FROM held
    WHERE held_until > midnight
)
SELECT stationcode, local_day, sum(elapsed) AS covered_seconds,
       coalesce(sum(elapsed) FILTER (numbikesavailable = 0), 0) AS empty_seconds,
       coalesce(sum(elapsed) FILTER (numdocksavailable = 0), 0) AS full_seconds,
       coalesce(sum(elapsed) FILTER ('NON' IN (is_installed, is_renting, is_returning)), 0)
           AS closed_seconds
FROM pieces
GROUP BY ALL
