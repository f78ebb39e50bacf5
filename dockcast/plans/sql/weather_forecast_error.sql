WITH errors AS (
    SELECT CAST(number AS INTEGER) AS hour_index, factor,
           CASE factor WHEN 'temperature' THEN temperature WHEN 'wind' THEN wind ELSE humidity END
           - CAST(x AS DOUBLE) AS miss
    FROM weather_entries JOIN hour_factors ON hour_start = date_trunc('hour', event_time)
)
SELECT hour_index, factor, count(*) AS pairs, avg(miss) AS bias, avg(abs(miss)) AS mae,
       sqrt(avg(miss * miss)) AS rmse
FROM errors
WHERE miss IS NOT NULL
GROUP BY ALL
