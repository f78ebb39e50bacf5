SELECT facet, facet_value, count(*) AS readings
FROM (
    UNPIVOT (
        SELECT name, is_installed, is_renting, is_returning, nom_arrondissement_communes,
               strftime(local_clock, '%Y-%m-%d') AS duedate
        FROM readings
    ) ON COLUMNS(*) INTO NAME facet VALUE facet_value
)
GROUP BY ALL
