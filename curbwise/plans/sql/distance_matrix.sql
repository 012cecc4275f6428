, stops AS (
    SELECT * FROM hotspot_zones WHERE priority_tier = 'Critical' ORDER BY priority_rank LIMIT 10
)
SELECT a.cluster_id AS src_cluster, b.cluster_id AS dst_cluster,
    CASE WHEN a.cluster_id = b.cluster_id THEN 0 ELSE CAST(floor(2 * 6371000.0 * atan2(sqrt(h), sqrt(1 - h))) AS BIGINT) END AS meters
FROM (SELECT a.cluster_id AS ac, b.cluster_id AS bc,
        sin(radians(b.centroid_lat - a.centroid_lat) / 2) ^ 2
        + cos(radians(a.centroid_lat)) * cos(radians(b.centroid_lat)) * sin(radians(b.centroid_lon - a.centroid_lon) / 2) ^ 2 AS h
      FROM stops a, stops b) x
JOIN stops a ON a.cluster_id = x.ac JOIN stops b ON b.cluster_id = x.bc
