WITH in_time AS (
    SELECT *, CAST(date_trunc('week', received_at) AS DATE) AS batch_week
    FROM windowed_paris_elements
    WHERE source = 'station topic' OR (source = 'station response' AND number = 10)
    QUALIFY coalesce(
        window_end > max(duedate) OVER (
            ORDER BY batch_week RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
        ) - INTERVAL 10 MINUTE,
        true
    )
),
totals AS (
    SELECT window_start, window_end, date,
           CAST(sum(numbikesavailable) AS BIGINT) AS num_bikes_available
    FROM in_time
    GROUP BY ALL
),
averages AS (
    SELECT window_start, window_end, date,
           avg(temperature) AS avg_temperature, avg(wind) AS avg_wind
    FROM windowed_weather_elements
    WHERE source = 'weather topic' OR (source = 'weather response' AND number = 11)
    GROUP BY ALL
)
SELECT * FROM totals FULL JOIN averages USING (window_start, window_end, date)
