SELECT violation_type, count(*) AS count FROM (SELECT unnest(labels) AS violation_type FROM scored) GROUP BY violation_type
