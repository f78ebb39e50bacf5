SELECT split_part(source, ' ', 1) AS feed, date_trunc('hour', received_at) AS hour_start,
       count(*) AS messages, CAST(coalesce(sum(size), 0) AS BIGINT) AS payload_bytes,
       count(*) - count(instant) AS without_time, max(instant) AS newest_time
FROM decoded
WHERE source IN ('station topic', 'weather topic')
GROUP BY ALL
