WITH totals AS (
    SELECT window_start, window_end, date,
           CAST(sum(numbikesavailable) AS BIGINT) AS num_bikes_available
    FROM windowed_paris_elements
    WHERE source = 'station response' AND number = 10
    GROUP BY ALL
),
averages AS (
    SELECT window_start, window_end, date,
           avg(temperature) AS avg_temperature, avg(wind) AS avg_wind
    FROM windowed_weather_elements
    WHERE source = 'weather response' AND number = 11
    GROUP BY ALL
)
SELECT * FROM totals FULL JOIN averages USING (window_start, window_end, date)
