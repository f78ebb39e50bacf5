WITH first_messages AS (
    SELECT *
    FROM windowed_paris_elements
    WHERE source = 'station topic' AND stationcode IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY stationcode, duedate ORDER BY received_at, id) = 1
)
SELECT window_start, window_end, date, count(*) AS updates,
       CAST(sum(numbikesavailable) AS BIGINT) AS num_bikes_available
FROM first_messages
GROUP BY ALL
