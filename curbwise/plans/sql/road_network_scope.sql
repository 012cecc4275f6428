, box AS (
    SELECT min(centroid_lat) - 0.005 AS lat_min, max(centroid_lat) + 0.005 AS lat_max,
        min(centroid_lon) - 0.005 AS lon_min, max(centroid_lon) + 0.005 AS lon_max
    FROM (SELECT * FROM hotspot_zones ORDER BY priority_rank LIMIT 50)
), scoped AS (
    SELECT n.* FROM road_nodes n, box b
    WHERE n.lat BETWEEN b.lat_min AND b.lat_max AND n.lon BETWEEN b.lon_min AND b.lon_max
)
SELECT e.edge_id, e.src, e.dst, s.lat AS src_lat, s.lon AS src_lon, d.lat AS dst_lat, d.lon AS dst_lon
FROM road_edges e JOIN scoped s ON e.src = s.node_id JOIN scoped d ON e.dst = d.node_id
