SELECT nom_arrondissement_communes AS municipality, window_start, window_end,
       strftime(local_clock, '%Y-%m-%d') AS local_date,
       strftime(timezone('Europe/Paris', timezone('UTC', window_start)),
                '%Y-%m-%d %H:%M:%S') AS local_start,
       count(*) AS readings,
       CAST(sum(numbikesavailable) AS BIGINT) AS num_bikes_available
FROM windowed_readings
WHERE nom_arrondissement_communes IS NOT NULL
GROUP BY ALL
