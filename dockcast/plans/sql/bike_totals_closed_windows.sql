SELECT window_start, window_end, date, CAST(sum(numbikesavailable) AS BIGINT) AS num_bikes_available
FROM in_time_by_week
WHERE window_end <= (SELECT max(duedate) FROM in_time_by_week) - INTERVAL 10 MINUTE
GROUP BY ALL
