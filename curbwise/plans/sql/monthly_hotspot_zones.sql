, cells AS (
    SELECT strftime(date, '%Y-%m') AS grp, date, cis_h, cluster_id FROM scored
), zstats AS (
    SELECT grp, cluster_id, count(*) AS total_violations, count(DISTINCT date) AS n_days_active,
        CAST(sum(cis_h) AS DOUBLE) / 100.0 AS total_CIS, CAST(max(cis_h) AS DOUBLE) / 100.0 AS max_CIS,
        count(*) / greatest(count(DISTINCT date), 1) AS vpad
    FROM cells GROUP BY grp, cluster_id
), q AS (
    SELECT * FROM zstats WHERE total_violations >= 10 AND n_days_active >= 3
), sc AS (
    SELECT *, round_even((
        0.5 * 100.0 * (total_CIS - min(total_CIS) OVER g) / (max(total_CIS) OVER g - min(total_CIS) OVER g + 1e-9)
        + 0.3 * 100.0 * (vpad - min(vpad) OVER g) / (max(vpad) OVER g - min(vpad) OVER g + 1e-9)
        + 0.2 * 100.0 * (max_CIS - min(max_CIS) OVER g) / (max(max_CIS) OVER g - min(max_CIS) OVER g + 1e-9)) * 100, 0) / 100 AS EPI
    FROM q WINDOW g AS (PARTITION BY grp)
), rk AS (
    SELECT *, row_number() OVER (PARTITION BY grp ORDER BY EPI DESC, cluster_id) AS priority_rank,
        count(*) OVER (PARTITION BY grp) AS n_zones FROM sc
)
SELECT grp AS month, cluster_id, total_violations, n_days_active, total_CIS, EPI, priority_rank,
    CASE WHEN priority_rank / n_zones <= 0.10 THEN 'Critical' WHEN priority_rank / n_zones <= 0.30 THEN 'High'
         WHEN priority_rank / n_zones <= 0.60 THEN 'Medium' ELSE 'Low' END AS priority_tier
FROM rk
