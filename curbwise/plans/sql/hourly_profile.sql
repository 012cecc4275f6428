SELECT h.hour, CAST(floor((coalesce(sum(cis_h), 0) + 50) / 100) AS BIGINT) AS total_cis, (h.hour >= 21 OR h.hour < 8) AS is_night
FROM (SELECT CAST(range AS INTEGER) AS hour FROM range(24)) h LEFT JOIN scored s ON s.hour = h.hour
GROUP BY h.hour
