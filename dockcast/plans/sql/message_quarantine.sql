WITH messages AS (
    SELECT 'station' AS feed, message_id, size, object, instant, stationcode,
           raw_numbers[1:3] AS raw_numbers, numbers[1:3] AS numbers
    FROM station_topic
    UNION ALL
    SELECT 'weather', message_id, size, object, instant, '', raw_numbers[6:7], numbers[6:7]
    FROM weather_topic
),
judged AS (
    SELECT feed, message_id,
           CASE WHEN object IS NULL THEN 'not_an_object'
                WHEN instant IS NULL THEN 'no_time'
                WHEN stationcode IS NULL THEN 'no_station'
                WHEN len([n FOR n IN raw_numbers IF json_type(n) <> 'NULL']) > list_count(numbers)
                THEN 'bad_number' END AS reason,
           CAST(size AS INTEGER) AS payload_bytes
    FROM messages
)
SELECT * FROM judged WHERE reason IS NOT NULL
