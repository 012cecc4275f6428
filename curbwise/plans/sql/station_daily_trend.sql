SELECT police_station, date, CAST(sum(cis_h) AS DOUBLE) / 100.0 AS total_CIS, count(*) AS violation_count
FROM scored WHERE police_station IS NOT NULL GROUP BY police_station, date
