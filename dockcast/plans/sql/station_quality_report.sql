SELECT CAST(received_at AS DATE) AS day, count(*) AS readings,
       count(*) - count(DISTINCT reading_id) AS replayed,
       count(*) FILTER (stationcode IS NULL OR duedate IS NULL) AS no_key,
       count(*) FILTER (numbikesavailable IS NULL OR numdocksavailable IS NULL OR capacity IS NULL)
           AS missing_count,
       count(*) FILTER (least(numbikesavailable, numdocksavailable, capacity) < 0)
           AS negative_count,
       count(*) FILTER (CAST(numbikesavailable AS BIGINT) + numdocksavailable > capacity)
           AS over_capacity,
       count(*) FILTER (CAST(mechanical AS BIGINT) + ebike <> numbikesavailable) AS kind_mismatch,
       count(*) FILTER (is_installed NOT IN ('OUI', 'NON') OR is_renting NOT IN ('OUI', 'NON')
                        OR is_returning NOT IN ('OUI', 'NON')) AS bad_flag,
       count(*) FILTER (duedate > received_at) AS from_future
FROM readings
GROUP BY ALL
