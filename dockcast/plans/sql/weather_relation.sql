SELECT factor, count(x) AS pairs,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS pearson_r,
       (count(x) * sum(x * y) - sum(x) * sum(y))
           / nullif(count(x) * sum(x * x) - sum(x) * sum(x), 0) AS slope,
       (sum(y) * sum(x * x) - sum(x) * sum(x * y))
           / nullif(count(x) * sum(x * x) - sum(x) * sum(x), 0) AS intercept
FROM factors
LEFT JOIN (SELECT * FROM factor_pairs WHERE nom_arrondissement_communes = 'Paris') USING (factor)
GROUP BY factor
