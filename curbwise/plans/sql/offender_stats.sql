, places AS (
    SELECT vehicle_number, location, min(row_id) AS first_row FROM scored
    WHERE vehicle_number IS NOT NULL GROUP BY vehicle_number, location
), firsts AS (
    SELECT vehicle_number, list(location ORDER BY first_row) AS zones_hit FROM (
        SELECT *, row_number() OVER (PARTITION BY vehicle_number ORDER BY first_row) AS rn FROM places) WHERE rn <= 5
    GROUP BY vehicle_number
)
SELECT s.vehicle_number, count(*) AS n_violations, CAST(sum(cis_h) AS DOUBLE) / 100.0 AS total_cis, any_value(f.zones_hit) AS zones_hit
FROM scored s JOIN firsts f ON s.vehicle_number = f.vehicle_number
GROUP BY s.vehicle_number
