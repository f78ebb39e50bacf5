SELECT message_id, duedate, stationcode, numbikesavailable, numdocksavailable, capacity,
       nom_arrondissement_communes
FROM station_topic
