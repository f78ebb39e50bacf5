WITH cells AS (
    SELECT stationcode, avg(occupancy) FILTER (wet) AS when_wet,
           avg(occupancy) FILTER (NOT wet) AS when_dry
    FROM updates JOIN hours USING (hour_start)
    GROUP BY stationcode, hour(local_clock), isodow(local_clock) >= 6
)
SELECT stationcode, count(*) AS cells,
       avg(when_wet) AS wet_occupancy, avg(when_dry) AS dry_occupancy
FROM cells
WHERE when_wet IS NOT NULL AND when_dry IS NOT NULL
GROUP BY ALL
