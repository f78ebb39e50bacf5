WITH ranked AS (
    SELECT factor,
           rank() OVER (PARTITION BY factor ORDER BY x)
               + (count(*) OVER (PARTITION BY factor, x) - 1) / 2 AS a,
           rank() OVER (PARTITION BY factor ORDER BY y)
               + (count(*) OVER (PARTITION BY factor, y) - 1) / 2 AS b
    FROM factor_pairs
    WHERE nom_arrondissement_communes = 'Paris'
)
SELECT factor, count(a) AS pairs,
       CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS spearman_rho
FROM factors LEFT JOIN ranked USING (factor)
GROUP BY factor
