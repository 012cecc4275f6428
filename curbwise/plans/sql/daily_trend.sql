SELECT strftime(date, '%Y-%m-%d') AS date, CAST(sum(cis_h) AS DOUBLE) / 100.0 AS total_CIS, count(*) AS violation_count
FROM scored GROUP BY date
