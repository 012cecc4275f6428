SELECT * FROM hotspot_zones ORDER BY priority_rank LIMIT 200
