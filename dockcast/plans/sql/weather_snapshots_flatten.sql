SELECT id AS snapshot_id, CAST(number AS INTEGER) AS hour_index, instant AS date, hour_data,
       event_time, temperature, wind, humidity, object ->> '$.sky' AS sky
FROM weather_entries
