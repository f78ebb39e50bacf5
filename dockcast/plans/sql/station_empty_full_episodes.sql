WITH states AS (
    SELECT stationcode, duedate,
           CASE WHEN numbikesavailable = 0 THEN 'empty' WHEN numdocksavailable = 0 THEN 'full'
                ELSE 'ok' END AS state
    FROM updates
    WHERE numbikesavailable IS NOT NULL AND numdocksavailable IS NOT NULL
),
marked AS (
    SELECT *, lead(duedate) OVER station AS next_at,
           CASE WHEN state = lag(state) OVER station
                 AND duedate <= lag(duedate) OVER station + INTERVAL 2 HOUR
                THEN 0 ELSE 1 END AS starts
    FROM states
    WINDOW station AS (PARTITION BY stationcode ORDER BY duedate)
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY stationcode ORDER BY duedate) AS episode FROM marked
)
SELECT stationcode, min(duedate) AS started_at, state, max(duedate) AS last_seen_at,
       CASE WHEN last(next_at ORDER BY duedate) <= max(duedate) + INTERVAL 2 HOUR
            THEN max(next_at) END AS ended_at,
       count(*) AS updates
FROM numbered
WHERE state <> 'ok'
GROUP BY stationcode, episode, state
