WITH sent_updates AS (
    SELECT stationcode, duedate, [numbikesavailable, numdocksavailable, capacity] AS sent
    FROM station_topic
    WHERE stationcode IS NOT NULL AND duedate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stationcode, duedate
                               ORDER BY received_at DESC, message_id DESC) = 1
),
compared AS (
    SELECT CAST(duedate AS DATE) AS day,
           CASE WHEN sent IS NULL THEN 'only stored'
                WHEN reading_id IS NULL THEN 'only sent'
                WHEN sent IS DISTINCT FROM [numbikesavailable, numdocksavailable, capacity]
                THEN 'differing'
                ELSE 'agreeing' END AS outcome
    FROM updates FULL JOIN sent_updates USING (stationcode, duedate)
)
SELECT day,
       count(*) FILTER (outcome = 'only stored') AS only_stored,
       count(*) FILTER (outcome = 'only sent') AS only_sent,
       count(*) FILTER (outcome = 'agreeing') AS agreeing,
       count(*) FILTER (outcome = 'differing') AS differing
FROM compared
GROUP BY day
