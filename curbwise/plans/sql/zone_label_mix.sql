, occ AS (
    SELECT cluster_id, violation_type, count(*) AS n_occurrences
    FROM (SELECT cluster_id, unnest(labels) AS violation_type FROM scored
          WHERE cluster_id IN (SELECT cluster_id FROM hotspot_zones))
    GROUP BY cluster_id, violation_type
)
SELECT cluster_id, violation_type, n_occurrences,
    round_even(100.0 * n_occurrences / sum(n_occurrences) OVER (PARTITION BY cluster_id) * 100, 0) / 100 AS share_pct
FROM occ
