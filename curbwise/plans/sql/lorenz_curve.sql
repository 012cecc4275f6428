, vehicles AS (
    SELECT vehicle_number, count(*) AS n_violations, sum(cis_h) AS sum_h
    FROM scored WHERE vehicle_number IS NOT NULL GROUP BY vehicle_number
), ordered AS (
    SELECT *, row_number() OVER (ORDER BY sum_h DESC, vehicle_number) AS pos, count(*) OVER () AS V, sum(sum_h) OVER () AS S
    FROM vehicles
)
SELECT x, y FROM (SELECT 0 AS x, 0.0 AS y UNION ALL SELECT 100, 100.0 UNION ALL SELECT pct, cis_share FROM (SELECT CAST(p.pct AS INTEGER) AS pct, CAST(floor(coalesce(max(V), 0) * p.pct / 100) AS BIGINT) AS n_top,
    CASE WHEN floor(coalesce(max(V), 0) * p.pct / 100) = 0 THEN 0.0
         ELSE round_even(100.0 * sum(sum_h) FILTER (WHERE pos <= floor(V * p.pct / 100)) / max(S) * 100, 0) / 100 END AS cis_share
FROM (SELECT unnest([1, 5, 10, 20, 50]) AS pct) p LEFT JOIN ordered o ON true
GROUP BY p.pct
))
