SELECT reading_id, observation_id, stationcode, duedate, numbikesavailable, temperature, wind
FROM readings JOIN observations ON duedate = date
WHERE nom_arrondissement_communes = 'Paris'
