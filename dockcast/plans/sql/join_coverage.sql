WITH partners AS (
    SELECT CAST(duedate AS DATE) AS day,
           (SELECT count(*) FROM observations WHERE date = duedate) AS exact,
           (SELECT count(*) FROM hours WHERE hour_start = date_trunc('hour', duedate)) AS in_hour
    FROM readings
    WHERE duedate IS NOT NULL AND nom_arrondissement_communes = 'Paris'
)
SELECT day, count(*) AS readings, count(*) FILTER (exact > 0) AS exact_matched,
       CAST(sum(exact) AS BIGINT) AS exact_pairs, count(*) FILTER (in_hour > 0) AS hour_matched
FROM partners
GROUP BY ALL
