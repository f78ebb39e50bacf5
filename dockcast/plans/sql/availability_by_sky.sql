SELECT sky_state AS sky, count(*) AS updates, avg(numbikesavailable) AS avg_bikes,
       sum(numbikesavailable) FILTER (capacity > 0) / sum(capacity) FILTER (capacity > 0)
           AS fill_ratio,
       sum(ebike) FILTER (mechanical IS NOT NULL)
           / nullif(sum(CAST(ebike AS BIGINT) + mechanical), 0) AS ebike_share
FROM paris_updates JOIN hours USING (hour_start)
WHERE numbikesavailable IS NOT NULL
GROUP BY sky_state
