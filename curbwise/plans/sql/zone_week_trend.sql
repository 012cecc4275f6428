, weekly AS (
    SELECT s.cluster_id, s.date - CAST(s.dow AS INTEGER) AS week_start, count(*) AS n_rows, sum(cis_h) AS s
    FROM scored s WHERE s.cluster_id IN (SELECT cluster_id FROM hotspot_zones)
    GROUP BY 1, 2
)
SELECT w.cluster_id, w.week_start, w.n_rows, CAST(w.s AS DOUBLE) / 100.0 AS total_CIS,
    CAST(coalesce(p.s, 0) AS DOUBLE) / 100.0 AS prev_week_CIS,
    CASE WHEN coalesce(p.s, 0) > 0 THEN 100.0 * (w.s - p.s) / p.s END AS change_pct
FROM weekly w LEFT JOIN weekly p ON p.cluster_id = w.cluster_id AND p.week_start = w.week_start - 7
