SELECT stationcode, CAST(local_clock AS DATE) AS local_day, count(*) AS steps,
       CAST(sum(greatest(-change, 0)) AS BIGINT) AS departures,
       CAST(sum(greatest(change, 0)) AS BIGINT) AS arrivals,
       CAST(sum(change) AS BIGINT) AS net_change
FROM count_steps
GROUP BY ALL
