, per AS (
    SELECT police_station, vehicle_number, count(*) AS n_violations, sum(cis_h) AS sum_h
    FROM scored WHERE police_station IS NOT NULL AND vehicle_number IS NOT NULL
    GROUP BY 1, 2 HAVING count(*) >= 3
)
SELECT police_station, CAST(rank AS INTEGER) AS rank, vehicle_number, n_violations, CAST(sum_h AS DOUBLE) / 100.0 AS total_cis
FROM (SELECT *, row_number() OVER (PARTITION BY police_station ORDER BY sum_h DESC, vehicle_number) AS rank FROM per)
WHERE rank <= 10
