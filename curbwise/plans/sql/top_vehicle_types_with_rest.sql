, b AS (
    SELECT vehicle_type, count(*) AS count FROM scored WHERE vehicle_type IS NOT NULL GROUP BY vehicle_type
), r AS (
    SELECT CAST(row_number() OVER (ORDER BY count DESC, vehicle_type) AS INTEGER) AS rank, vehicle_type, count FROM b
)
SELECT rank, vehicle_type, count FROM r WHERE rank <= 7
UNION ALL
SELECT 8, 'Others', CAST(coalesce(sum(count) FILTER (WHERE rank > 7), 0) AS BIGINT) FROM r
