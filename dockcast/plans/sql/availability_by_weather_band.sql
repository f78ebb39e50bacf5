WITH banded AS (
    SELECT *, CASE factor WHEN 'temperature' THEN 5 ELSE 10 END AS width
    FROM factor_pairs
    WHERE nom_arrondissement_communes = 'Paris'
)
SELECT factor, CAST(floor(x / width) * width AS BIGINT) AS band_start,
       count(*) AS updates, avg(y) AS avg_bikes,
       sum(y) FILTER (capacity > 0) / sum(capacity) FILTER (capacity > 0) AS fill_ratio
FROM banded
GROUP BY ALL
