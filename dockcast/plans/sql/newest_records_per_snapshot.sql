SELECT id AS snapshot_id,
       CAST(row_number() OVER (
           PARTITION BY id ORDER BY duedate DESC NULLS LAST, stationcode NULLS LAST, number
       ) AS INTEGER) AS place,
       CAST(number AS INTEGER) AS record_index, stationcode, duedate, numbikesavailable
FROM station_records
WHERE nom_arrondissement_communes = 'Paris' AND (object ->> '$.is_installed') = 'OUI'
QUALIFY place <= 500
