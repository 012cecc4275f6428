SELECT min(centroid_lat) - 0.005 AS lat_min, max(centroid_lat) + 0.005 AS lat_max,
    min(centroid_lon) - 0.005 AS lon_min, max(centroid_lon) + 0.005 AS lon_max
FROM (SELECT * FROM hotspot_zones ORDER BY priority_rank LIMIT 50)
