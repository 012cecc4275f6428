, base AS (
    SELECT coalesce(sum(total_CIS), 0.0) AS baseline_cis
    FROM (SELECT total_CIS FROM hotspot_zones WHERE priority_tier = 'Critical' ORDER BY priority_rank LIMIT 10)
)
SELECT CAST(r.range AS INTEGER) AS rate, CAST(baseline_cis AS DOUBLE) AS baseline_cis,
    CAST(floor(baseline_cis * r.range / 100.0 + 0.5) AS BIGINT) AS reduced_cis
FROM base, range(20, 81) r
