WITH totals AS (
    SELECT window_start, date,
           bool_or(received_at < TIMESTAMP '2024-04-01') AS was_stored,
           sum(numbikesavailable) FILTER (received_at < TIMESTAMP '2024-04-01') AS old_total,
           sum(numbikesavailable) AS new_total
    FROM windowed_readings
    WHERE nom_arrondissement_communes = 'Paris'
    GROUP BY ALL
)
SELECT window_start, date, CASE WHEN was_stored THEN 'updated' ELSE 'inserted' END AS change_type,
       CAST(old_total AS BIGINT) AS old_total, CAST(new_total AS BIGINT) AS new_total
FROM totals
WHERE NOT was_stored OR old_total IS DISTINCT FROM new_total
