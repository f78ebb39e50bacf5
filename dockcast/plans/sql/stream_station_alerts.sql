WITH accepted AS (
    SELECT message_id, stationcode, duedate,
           CASE WHEN numbikesavailable = 0 THEN 'empty' WHEN numdocksavailable = 0 THEN 'full'
                ELSE 'ok' END AS state
    FROM station_topic
    WHERE stationcode IS NOT NULL AND duedate IS NOT NULL
      AND numbikesavailable IS NOT NULL AND numdocksavailable IS NOT NULL
    QUALIFY coalesce(
        duedate > max(duedate) OVER (PARTITION BY stationcode ORDER BY received_at, message_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        true
    )
)
SELECT message_id, stationcode, duedate,
       lag(state, 1, 'ok') OVER (PARTITION BY stationcode ORDER BY duedate) AS previous_state, state
FROM accepted
QUALIFY state <> previous_state
