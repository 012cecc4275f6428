, vehicles AS (
    SELECT vehicle_number, count(*) AS n_violations, sum(cis_h) AS sum_h
    FROM scored WHERE vehicle_number IS NOT NULL GROUP BY vehicle_number
), ordered AS (
    SELECT *, row_number() OVER (ORDER BY sum_h DESC, vehicle_number) AS pos, count(*) OVER () AS V, sum(sum_h) OVER () AS S
    FROM vehicles
)
SELECT count(*) FILTER (WHERE n_violations >= 3) AS chronic_count,
    CASE WHEN count(*) > 0 THEN round_even(100.0 * count(*) FILTER (WHERE n_violations >= 3) / count(*) * 100, 0) / 100 END AS chronic_population_share_pct,
    CASE WHEN count(*) > 0 THEN round_even(100.0 * coalesce(sum(sum_h) FILTER (WHERE n_violations >= 3), 0) / sum(sum_h) * 100, 0) / 100 END AS chronic_cis_share_pct,
    count(*) AS total_unique_vehicles
FROM vehicles
