WITH rates AS (
    SELECT hour_start, hour(local_clock) AS local_hour, isodow(local_clock) >= 6 AS weekend,
           sum(greatest(-change, 0)) / count(DISTINCT stationcode) AS rate
    FROM count_steps
    GROUP BY ALL
),
compared AS (
    SELECT hour_start, rate,
           avg(rate) FILTER (NOT wet) OVER (PARTITION BY local_hour, weekend) AS usual
    FROM rates LEFT JOIN hours USING (hour_start)
),
onsets AS (
    SELECT hour_start AS onset
    FROM hours
    WHERE wet AND hour_start - INTERVAL 1 HOUR IN (SELECT hour_start FROM hours WHERE NOT wet)
)
SELECT CAST(date_diff('hour', onset, hour_start) AS INTEGER) AS hours_since, count(*) AS onsets,
       avg(rate) AS usage_rate, avg(usual) AS usual_rate,
       usage_rate / nullif(usual_rate, 0) AS relative_use
FROM compared JOIN onsets ON hour_start BETWEEN onset - INTERVAL 3 HOUR AND onset + INTERVAL 6 HOUR
WHERE usual IS NOT NULL
GROUP BY 1
