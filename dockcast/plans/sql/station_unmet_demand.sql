WITH renting_steps AS (
    SELECT stationcode, hour_start, hour(local_clock) AS local_hour,
           lag(numbikesavailable) OVER station = 0 AS empty,
           greatest(lag(numbikesavailable) OVER station - numbikesavailable, 0) AS departures,
           (epoch_us(duedate) - epoch_us(lag(duedate) OVER station)) / 3600e6 AS length
    FROM updates
    WHERE numbikesavailable BETWEEN 0 AND capacity
    WINDOW station AS (PARTITION BY stationcode ORDER BY duedate)
    QUALIFY duedate <= lag(duedate) OVER station + INTERVAL 2 HOUR
        AND lag(is_renting) OVER station = 'OUI'
),
rated AS (
    SELECT *, sum(departures) OVER cell / sum(length) FILTER (NOT empty) OVER cell AS rate
    FROM renting_steps JOIN hours USING (hour_start)
    WINDOW cell AS (PARTITION BY stationcode, wet, local_hour)
)
SELECT stationcode, wet, CAST(sum(departures) AS BIGINT) AS departures,
       coalesce(sum(length) FILTER (empty), 0) AS empty_hours,
       coalesce(sum(length) FILTER (empty AND rate IS NULL), 0) AS unrated_hours,
       coalesce(sum(length * rate) FILTER (empty), 0) AS lost_departures
FROM rated
GROUP BY stationcode, wet
