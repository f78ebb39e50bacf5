WITH copies AS (
    SELECT stationcode, duedate, count(*) AS copies, min(received_at) AS first_received_at,
           count(DISTINCT numbikesavailable) > 1 AS conflicting
    FROM readings
    GROUP BY ALL
)
SELECT stationcode, duedate, reading_id, numbikesavailable, numdocksavailable, capacity,
       copies.copies, first_received_at, conflicting
FROM updates JOIN copies USING (stationcode, duedate)
