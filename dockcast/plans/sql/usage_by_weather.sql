SELECT wet, CAST(floor(temperature / 5) * 5 AS BIGINT) AS temperature_band,
       count(DISTINCT (stationcode, hour_start)) AS station_hours,
       CAST(sum(greatest(-change, 0)) AS BIGINT) AS departures,
       departures / station_hours AS departure_rate
FROM count_steps JOIN hours USING (hour_start)
WHERE temperature IS NOT NULL
GROUP BY 1, 2
