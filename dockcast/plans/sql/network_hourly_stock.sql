SELECT nom_arrondissement_communes AS municipality, full_hour AS hour_start, count(*) AS stations,
       CAST(sum(numbikesavailable) AS BIGINT) AS bikes,
       CAST(sum(ebike) AS BIGINT) AS ebikes,
       CAST(sum(numdocksavailable) AS BIGINT) AS free_docks,
       CAST(sum(capacity) AS BIGINT) AS capacity
FROM hourly_states
WHERE nom_arrondissement_communes IS NOT NULL
GROUP BY ALL
