WITH levels AS (
    SELECT hour_start, round(avg(occupancy), 12) AS level
    FROM paris_updates
    WHERE occupancy IS NOT NULL
    GROUP BY ALL
),
paired AS (
    SELECT factor, date_diff('hour', hour_factors.hour_start, levels.hour_start) AS lag_hours,
           level, x
    FROM levels, hour_factors
)
SELECT factor, CAST(lag_hours AS INTEGER) AS lag_hours, count(x) AS pairs,
       CASE WHEN min(x) < max(x) AND min(level) < max(level) THEN corr(level, x) END AS pearson_r
FROM (SELECT * FROM factors, range(25) AS lags(lag_hours))
LEFT JOIN paired USING (factor, lag_hours)
GROUP BY 1, 2
