WITH schemas(feed, declared_names) AS (
    VALUES ('station', ['duedate', 'stationcode', 'numbikesavailable', 'numdocksavailable',
                        'capacity', 'nom_arrondissement_communes']),
           ('weather', ['date', 'hour_data', 'temperature', 'wind'])
),
taken AS (
    SELECT feed, declared_names, CAST(received_at AS DATE) AS day, object,
           count(*) OVER (PARTITION BY feed, CAST(received_at AS DATE)) AS of_day
    FROM payloads JOIN schemas ON source = feed || ' topic'
    WHERE object IS NOT NULL
),
members AS (
    SELECT *, unnest(json_keys(object)) AS member, unnest(object -> '$.*') AS content FROM taken
    UNION ALL
    SELECT *, unnest([n FOR n IN declared_names IF NOT list_contains(json_keys(object), n)]), NULL
    FROM taken
),
typed AS (
    SELECT *,
           CASE WHEN NOT list_contains(json_keys(object), member) THEN 'missing'
                WHEN coalesce(json_type(content), 'NULL') = 'NULL' THEN 'null'
                WHEN json_type(content) = 'VARCHAR' THEN 'string'
                WHEN json_type(content) IN ('BOOLEAN', 'ARRAY', 'OBJECT')
                THEN lower(json_type(content))
                WHEN json_type(content) IN ('BIGINT', 'UBIGINT')
                 AND TRY_CAST(content AS INTEGER) IS NOT NULL THEN 'int'
                ELSE 'number' END AS kind
    FROM members
)
SELECT feed, day, member, kind AS json_type, list_contains(declared_names, member) AS declared,
       count(*) AS messages, count(*) / of_day AS share,
       day = min(day) OVER (PARTITION BY feed, member, kind) AS is_new
FROM typed
GROUP BY feed, day, member, kind, declared_names, of_day
