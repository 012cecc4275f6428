SELECT b.time_bucket, count(s.row_id) AS n_rows, coalesce(CAST(sum(s.cis_h) AS DOUBLE), 0) / 100.0 AS total_cis
FROM (VALUES ('morning_peak', 6, 9), ('daytime_offpeak', 10, 15), ('evening_peak', 16, 19),
             ('night', 20, 23), ('late_night_early_morning', 0, 5)) b(time_bucket, lo, hi)
LEFT JOIN scored s ON s.hour BETWEEN b.lo AND b.hi
GROUP BY b.time_bucket
