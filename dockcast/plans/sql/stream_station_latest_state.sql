SELECT stationcode, duedate, message_id, numbikesavailable, numdocksavailable, capacity,
       nom_arrondissement_communes, count(*) OVER (PARTITION BY stationcode) AS messages
FROM station_topic
WHERE stationcode IS NOT NULL AND duedate IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY stationcode
                           ORDER BY duedate DESC, received_at DESC, message_id DESC) = 1
