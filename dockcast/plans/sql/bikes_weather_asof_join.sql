SELECT stationcode, duedate, numbikesavailable, date AS observed_at, temperature, wind
FROM updates LEFT JOIN observations ON date BETWEEN duedate - INTERVAL 3 HOUR AND duedate
QUALIFY row_number() OVER (
    PARTITION BY stationcode, duedate
    ORDER BY date DESC, observations.received_at DESC, observation_id DESC
) = 1
