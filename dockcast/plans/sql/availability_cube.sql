WITH cells AS (
    SELECT nom_arrondissement_communes AS town, strftime(local_clock, '%Y-%m-%d') AS day,
           coalesce(sky_state, 'unknown') AS weather, stationcode, numbikesavailable
    FROM updates LEFT JOIN hours USING (hour_start)
    WHERE numbikesavailable IS NOT NULL AND nom_arrondissement_communes IS NOT NULL
)
SELECT CAST(grouping(town, day, weather) AS INTEGER) AS rolled_up,
       coalesce(town, 'all') AS municipality, coalesce(day, 'all') AS local_date,
       coalesce(weather, 'all') AS sky,
       count(*) AS updates, count(DISTINCT stationcode) AS stations,
       avg(numbikesavailable) AS avg_bikes
FROM cells
GROUP BY CUBE (town, day, weather)
HAVING count(*) > 0
