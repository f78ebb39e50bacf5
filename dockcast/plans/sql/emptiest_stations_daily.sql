WITH counted AS (
    SELECT CAST(local_clock AS DATE) AS local_day, stationcode,
           count(DISTINCT hour_start) AS empty_hours
    FROM paris_updates
    WHERE is_installed = 'OUI' AND numbikesavailable = 0
    GROUP BY ALL
)
SELECT local_day,
       CAST(row_number() OVER (PARTITION BY local_day ORDER BY empty_hours DESC, stationcode)
            AS INTEGER) AS place,
       stationcode, empty_hours
FROM counted
QUALIFY place <= 10
