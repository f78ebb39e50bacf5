SELECT stamp_text AS date, hour_data, temperature, wind
FROM weather_entries
WHERE number = 11 AND json_type(object) = 'OBJECT'
