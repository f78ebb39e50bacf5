WITH paired AS (
    SELECT nom_arrondissement_communes AS municipality, factor, x, numbikesavailable AS y
    FROM station_topic JOIN hour_factors ON hour_start = date_trunc('hour', duedate)
)
SELECT municipality, factor, count(*) AS pairs,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS pearson_r,
       (count(x) * sum(x * y) - sum(x) * sum(y))
           / nullif(count(x) * sum(x * x) - sum(x) * sum(x), 0) AS slope,
       (sum(y) * sum(x * x) - sum(x) * sum(x * y))
           / nullif(count(x) * sum(x * x) - sum(x) * sum(x), 0) AS intercept
FROM paired
WHERE municipality IS NOT NULL AND y IS NOT NULL AND factor <> 'humidity'
GROUP BY municipality, factor
