WITH lagging AS (
    SELECT received_at,
           greatest(0, (max(epoch_us(duedate)) OVER (
               ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - epoch_us(duedate)) // 1000000) AS lateness
    FROM station_topic
    WHERE duedate IS NOT NULL AND nom_arrondissement_communes = 'Paris'
)
SELECT CAST(received_at AS DATE) AS day, count(*) AS messages,
       count(*) FILTER (lateness > 0) AS out_of_order,
       count(*) FILTER (lateness > 300) AS over_5_minutes,
       count(*) FILTER (lateness > 600) AS over_10_minutes,
       count(*) FILTER (lateness > 3600) AS over_1_hour,
       max(lateness) AS max_lateness_seconds
FROM lagging
GROUP BY ALL
