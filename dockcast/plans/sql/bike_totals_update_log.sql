SELECT batch_week, window_start, window_end, date,
       CAST(sum(sum(numbikesavailable)) OVER (PARTITION BY window_start, date ORDER BY batch_week)
            AS BIGINT) AS num_bikes_available
FROM in_time_by_week
GROUP BY batch_week, window_start, window_end, date
