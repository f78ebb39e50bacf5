SELECT CAST(row_number() OVER (ORDER BY duedate DESC, stationcode NULLS LAST, reading_id)
            AS INTEGER) AS place,
       reading_id, stationcode, duedate, numbikesavailable, numdocksavailable, capacity
FROM readings
WHERE duedate IS NOT NULL AND nom_arrondissement_communes = 'Paris' AND is_installed = 'OUI'
QUALIFY place <= 500
