, vehicles AS (
    SELECT vehicle_number, count(*) AS n_violations, sum(cis_h) AS sum_h
    FROM scored WHERE vehicle_number IS NOT NULL GROUP BY vehicle_number
), places AS (
    SELECT vehicle_number, location, min(row_id) AS first_row FROM scored
    WHERE vehicle_number IS NOT NULL GROUP BY vehicle_number, location
), firsts AS (
    SELECT vehicle_number, list(location ORDER BY first_row) AS zones_hit FROM (
        SELECT *, row_number() OVER (PARTITION BY vehicle_number ORDER BY first_row) AS rn FROM places) WHERE rn <= 5
    GROUP BY vehicle_number
), ordered AS (
    SELECT *, row_number() OVER (ORDER BY sum_h DESC, vehicle_number) AS pos, count(*) OVER () AS V, sum(sum_h) OVER () AS S
    FROM vehicles
)
SELECT CAST(row_number() OVER (ORDER BY sum_h DESC, v.vehicle_number) AS INTEGER) AS rank, v.vehicle_number, n_violations,
    CAST(sum_h AS DOUBLE) / 100.0 AS total_cis, f.zones_hit
FROM vehicles v JOIN firsts f ON v.vehicle_number = f.vehicle_number
WHERE n_violations >= 3
QUALIFY rank <= 20
