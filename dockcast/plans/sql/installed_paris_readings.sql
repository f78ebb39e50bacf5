SELECT reading_id, stationcode, duedate,
       strftime(local_clock, '%Y-%m-%d %H:%M:%S') AS local_time,
       CAST(floor(epoch(local_clock - duedate) / 60) AS INTEGER) AS utc_offset_minutes,
       numbikesavailable, numdocksavailable, capacity
FROM readings
WHERE nom_arrondissement_communes = 'Paris' AND is_installed = 'OUI'
