SELECT CAST(row_number() OVER (ORDER BY count DESC, violation_type) AS INTEGER) AS rank, violation_type, count
FROM (SELECT violation_type, count(*) AS count FROM (SELECT unnest(labels) AS violation_type FROM scored) GROUP BY violation_type)
QUALIFY rank <= 8
