-- Steps that many statements share. DuckDB ignores those that a statement does not use.
WITH
factors(factor) AS (VALUES ('temperature'), ('wind'), ('humidity')),

-- An instant lies in the window that starts with its five minutes, and in the one before.
slides(back) AS (VALUES (INTERVAL 0 MINUTE), (INTERVAL 5 MINUTE)),

readings AS (
    SELECT *, timezone('Europe/Paris', timezone('UTC', duedate)) AS local_clock
    FROM (
        SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at,
                          make_timestamp(epoch_us(duedate)) AS duedate)
        FROM station_readings
    )
),

windowed_readings AS (
    SELECT readings.*,
           time_bucket(INTERVAL 5 MINUTE, duedate) - back AS window_start,
           window_start + INTERVAL 10 MINUTE AS window_end,
           strftime(duedate, '%Y-%m-%d') AS date
    FROM readings, slides
    WHERE duedate IS NOT NULL
),

observations AS (
    SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at,
                      make_timestamp(epoch_us(date)) AS date)
    FROM weather_readings
),

updates AS (
    SELECT *,
           date_trunc('hour', duedate) AS hour_start,
           CASE WHEN capacity > 0 AND numbikesavailable BETWEEN 0 AND capacity
                THEN numbikesavailable / capacity END AS occupancy
    FROM readings
    WHERE stationcode IS NOT NULL AND duedate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stationcode, duedate
                               ORDER BY received_at DESC, reading_id DESC) = 1
),

paris_updates AS (SELECT * FROM updates WHERE nom_arrondissement_communes = 'Paris'),

hours AS (
    SELECT date_trunc('hour', date) AS hour_start, observation_id, temperature, wind, humidity, sky,
           coalesce(nullif(lower(trim(sky, ' ')), ''), 'unknown') AS sky_state,
           sky_state IN ('rain', 'snow') AS wet
    FROM observations
    WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hour_start
                               ORDER BY received_at DESC, observation_id DESC) = 1
),

hour_factors AS (
    SELECT hour_start, factor,
           CAST(CASE factor WHEN 'temperature' THEN temperature WHEN 'wind' THEN wind
                            ELSE humidity END AS HUGEINT) AS x
    FROM hours, factors
    WHERE x IS NOT NULL
),

-- Each update's bikes, y, with each factor's value in its hour, x.
factor_pairs AS (
    SELECT *, numbikesavailable AS y
    FROM updates JOIN hour_factors USING (hour_start)
    WHERE numbikesavailable IS NOT NULL
),

count_steps AS (
    SELECT stationcode, hour_start, local_clock,
           numbikesavailable - lag(numbikesavailable) OVER station AS change
    FROM updates
    WHERE numbikesavailable BETWEEN 0 AND capacity
    WINDOW station AS (PARTITION BY stationcode ORDER BY duedate)
    QUALIFY duedate <= lag(duedate) OVER station + INTERVAL 2 HOUR
),

hourly_states AS (
    SELECT updates.* EXCLUDE (hour_start), hour_start + to_hours(later) AS full_hour
    FROM updates, range(4) AS offsets(later)
    WHERE numbikesavailable IS NOT NULL
      AND duedate <= full_hour AND full_hour < duedate + INTERVAL 3 HOUR
    QUALIFY row_number() OVER (PARTITION BY stationcode, full_hour ORDER BY duedate DESC) = 1
),

-- Every payload of the four raw tables, as JSON if it is an object.
payloads AS NOT MATERIALIZED (
    SELECT source, id, make_timestamp(epoch_us(arrival)) AS received_at, size,
           CASE WHEN json_type(TRY_CAST(text AS JSON)) = 'OBJECT'
                THEN TRY_CAST(text AS JSON) END AS object
    FROM (
        SELECT 'station topic', message_id, received_at, octet_length(value), try(decode(value))
        FROM station_messages
        UNION ALL
        SELECT 'weather topic', message_id, received_at, octet_length(value), try(decode(value))
        FROM weather_messages
        UNION ALL
        SELECT 'station response', snapshot_id, fetched_at, NULL, body FROM station_snapshots
        UNION ALL
        SELECT 'weather response', snapshot_id, fetched_at, NULL, body FROM weather_snapshots
    ) AS raw(source, id, arrival, size, text)
),

-- Every message, station record and weather entry.
elements AS NOT MATERIALIZED (
    SELECT source, id, received_at, size, NULL AS number, object
    FROM payloads WHERE source IN ('station topic', 'weather topic')
    UNION ALL
    SELECT source, id, received_at, size, number, record -> '$.fields'
    FROM (
        SELECT * EXCLUDE (object), unnest(object -> '$.records[*]') AS record,
               unnest(range(len(object -> '$.records[*]'))) AS number
        FROM payloads
        WHERE source = 'station response' AND json_type(object, '$.records') = 'ARRAY'
    )
    UNION ALL
    SELECT source, id, received_at, size, TRY_CAST(label[5:] AS INTEGER), entry
    FROM (
        SELECT * EXCLUDE (object), unnest(json_keys(object, '$.hour_hour')) AS label,
               unnest(object -> '$.hour_hour.*') AS entry
        FROM payloads
        WHERE source = 'weather response' AND json_type(object, '$.hour_hour') = 'OBJECT'
    )
    WHERE regexp_full_match(label, 'hour[1-9][0-9]{0,8}')
),

stamped AS NOT MATERIALIZED (
    SELECT *,
           object -> CASE WHEN source LIKE 'station%' THEN '$.duedate' ELSE '$.date' END AS stamp,
           stamp ->> '$' AS stamp_text,
           regexp_extract(
               stamp_text,
               '^(\d{4}-\d\d?-\d\d?)(?:[T ]((?:[01]?\d|2[0-3]):\d\d)(:[0-5]\d(?:\.\d+)?)?'
               || '(Z|[+-]\d\d(?::?\d\d){0,2})?)?$',
               ['day', 'minute', 'second', 'zone']
           ) AS parts
    FROM elements
),

decoded AS NOT MATERIALIZED (
    SELECT *,
           CASE WHEN json_type(stamp) IN ('BIGINT', 'UBIGINT')
                 AND TRY_CAST(stamp AS BIGINT) BETWEEN -62135596800 AND 253402300799
                THEN make_timestamp(TRY_CAST(stamp AS BIGINT) * 1000000)
                ELSE make_timestamp(epoch_us(TRY_CAST(
                    parts.day || ' ' || coalesce(nullif(parts.minute, ''), '00:00')
                    || coalesce(nullif(parts.second, ''), ':00')
                    || coalesce(nullif(parts.zone, ''), 'Z') AS TIMESTAMPTZ))) END AS instant,
           json_extract(object, ['$.numbikesavailable', '$.numdocksavailable', '$.capacity',
                                 '$.mechanical', '$.ebike',
                                 '$.temperature', '$.wind', '$.humidity']) AS raw_numbers,
           [CASE WHEN json_type(n) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(n AS INTEGER) END
            FOR n IN raw_numbers] AS numbers
    FROM stamped
),

station_elements AS NOT MATERIALIZED (
    SELECT *, instant AS duedate, object ->> '$.stationcode' AS stationcode,
           numbers[1] AS numbikesavailable, numbers[2] AS numdocksavailable, numbers[3] AS capacity,
           object ->> '$.nom_arrondissement_communes' AS nom_arrondissement_communes
    FROM decoded
),

weather_elements AS NOT MATERIALIZED (
    SELECT *, object ->> '$.hour_data' AS hour_data,
           numbers[6] AS temperature, numbers[7] AS wind, numbers[8] AS humidity,
           CASE WHEN instant <> date_trunc('day', instant) THEN instant
                WHEN regexp_full_match(hour_data, '([01]?\d|2[0-3]):[0-5]\d')
                THEN CAST(instant AS DATE) + TRY_CAST(hour_data || ':00' AS TIME) END AS event_time
    FROM decoded
),

station_topic AS (SELECT *, id AS message_id FROM station_elements WHERE source = 'station topic'),
weather_topic AS (SELECT *, id AS message_id FROM weather_elements WHERE source = 'weather topic'),
station_records AS (SELECT * FROM station_elements WHERE source = 'station response'),
weather_entries AS (SELECT * FROM weather_elements WHERE source = 'weather response'),

windowed_paris_elements AS NOT MATERIALIZED (
    SELECT station_elements.*,
           time_bucket(INTERVAL 5 MINUTE, duedate) - back AS window_start,
           window_start + INTERVAL 10 MINUTE AS window_end,
           strftime(duedate, '%Y-%m-%d') AS date
    FROM station_elements, slides
    WHERE duedate IS NOT NULL AND nom_arrondissement_communes = 'Paris'
),

windowed_weather_elements AS NOT MATERIALIZED (
    SELECT weather_elements.*,
           time_bucket(INTERVAL 5 MINUTE, instant) - back AS window_start,
           window_start + INTERVAL 10 MINUTE AS window_end,
           strftime(instant, '%Y-%m-%d') AS date
    FROM weather_elements, slides
    WHERE instant IS NOT NULL
),

topic_totals AS (
    SELECT window_start, window_end, date, count(*) AS messages,
           CAST(sum(numbikesavailable) AS BIGINT) AS num_bikes_available
    FROM windowed_paris_elements
    WHERE source = 'station topic'
    GROUP BY ALL
),

topic_averages AS (
    SELECT window_start, window_end, date,
           avg(temperature) AS avg_temperature, avg(wind) AS avg_wind
    FROM windowed_weather_elements
    WHERE source = 'weather topic'
    GROUP BY ALL
),

-- With one batch per week of arrival: the messages in windows that their batch found still open.
in_time_by_week AS (
    SELECT *, CAST(date_trunc('week', received_at) AS DATE) AS batch_week
    FROM windowed_paris_elements
    WHERE source = 'station topic'
    QUALIFY coalesce(
        window_end > max(duedate) OVER (
            ORDER BY batch_week RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
        ) - INTERVAL 10 MINUTE,
        true
    )
)
