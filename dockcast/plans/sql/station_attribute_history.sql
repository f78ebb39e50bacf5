WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY stationcode ORDER BY duedate)
           - row_number() OVER (PARTITION BY stationcode, name, nom_arrondissement_communes,
                                             capacity
                                ORDER BY duedate) AS version
    FROM updates
    WHERE name IS NOT NULL AND nom_arrondissement_communes IS NOT NULL AND capacity IS NOT NULL
)
SELECT stationcode, min(duedate) AS valid_from,
       lead(min(duedate)) OVER (PARTITION BY stationcode ORDER BY min(duedate)) AS valid_to,
       name, nom_arrondissement_communes, capacity, count(*) AS updates
FROM numbered
GROUP BY stationcode, name, nom_arrondissement_communes, capacity, version
