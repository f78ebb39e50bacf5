SELECT stamp_text AS duedate, stationcode, numbikesavailable, numdocksavailable, capacity,
       nom_arrondissement_communes
FROM station_records
WHERE number = 10
