WITH polls AS (
    SELECT 'station' AS feed, received_at, object,
           json_array_length(object, '$.records') AS entries, entries >= 11 AS publishable
    FROM payloads WHERE source = 'station response'
    UNION ALL
    SELECT 'weather', received_at, object, len(json_keys(object, '$.hour_hour')),
           json_type(object, '$.hour_hour.hour11') = 'OBJECT'
    FROM payloads WHERE source = 'weather response'
)
SELECT feed, CAST(received_at AS DATE) AS day,
       CASE WHEN object IS NULL THEN 'unreadable' WHEN coalesce(entries, 0) = 0 THEN 'empty'
            WHEN publishable THEN 'ok' ELSE 'short' END AS status,
       count(*) AS responses, CAST(coalesce(sum(entries), 0) AS BIGINT) AS entries
FROM polls
GROUP BY 1, 2, 3
