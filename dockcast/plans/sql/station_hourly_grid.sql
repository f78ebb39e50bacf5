SELECT stationcode, full_hour AS hour_start, duedate, numbikesavailable, numdocksavailable, capacity
FROM hourly_states
