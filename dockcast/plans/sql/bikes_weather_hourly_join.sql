SELECT stationcode, duedate, hour_start, numbikesavailable, capacity,
       observation_id, temperature, wind, humidity, sky
FROM paris_updates LEFT JOIN hours USING (hour_start)
