SELECT
    count(*) FILTER (WHERE severity * vw * tw = 0) AS n_zero,
    count(*) FILTER (WHERE severity * vw * tw > 0) AS n_positive,
    avg(CAST(severity * vw * tw AS DOUBLE) / 100.0) FILTER (WHERE severity * vw * tw > 0) AS mean_cis,
    median(CAST(severity * vw * tw AS DOUBLE) / 100.0) FILTER (WHERE severity * vw * tw > 0) AS median_cis,
    max(CAST(severity * vw * tw AS DOUBLE) / 100.0) FILTER (WHERE severity * vw * tw > 0) AS max_cis
FROM impact
