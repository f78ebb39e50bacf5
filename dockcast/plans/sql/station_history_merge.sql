WITH sent AS (
    SELECT stationcode, duedate, received_at AS sent_at,
           [numbikesavailable, numdocksavailable, capacity] AS sent_counts
    FROM station_topic
    WHERE stationcode IS NOT NULL AND duedate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stationcode, duedate
                               ORDER BY received_at DESC, message_id DESC) = 1
),
merged AS (
    SELECT *, [numbikesavailable, numdocksavailable, capacity] AS stored_counts,
           CASE WHEN received_at IS NULL THEN 'inserted'
                WHEN sent_at > received_at AND sent_counts IS DISTINCT FROM stored_counts
                THEN 'updated'
                ELSE 'kept' END AS merge_action,
           CASE WHEN merge_action = 'kept' THEN stored_counts ELSE sent_counts END AS counts
    FROM updates FULL JOIN sent USING (stationcode, duedate)
)
SELECT stationcode, duedate,
       CASE WHEN merge_action = 'kept' THEN received_at ELSE sent_at END AS received_at,
       counts[1] AS numbikesavailable, counts[2] AS numdocksavailable, counts[3] AS capacity,
       merge_action
FROM merged
