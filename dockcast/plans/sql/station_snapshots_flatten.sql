SELECT id AS snapshot_id, CAST(number AS INTEGER) AS record_index, duedate, stationcode,
       numbikesavailable, numdocksavailable, capacity, nom_arrondissement_communes,
       object ->> '$.name' AS name,
       object ->> '$.is_installed' AS is_installed,
       object ->> '$.is_renting' AS is_renting,
       object ->> '$.is_returning' AS is_returning,
       numbers[4] AS mechanical, numbers[5] AS ebike
FROM station_records
