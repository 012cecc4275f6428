, dists AS (
    SELECT z.cluster_id, n.node_id,
        2 * 6371000.0 * atan2(sqrt(h), sqrt(1 - h)) AS d
    FROM (SELECT z.cluster_id, n.node_id,
            sin(radians(n.lat - z.centroid_lat) / 2) ^ 2
            + cos(radians(z.centroid_lat)) * cos(radians(n.lat)) * sin(radians(n.lon - z.centroid_lon) / 2) ^ 2 AS h
          FROM hotspot_zones z, road_nodes n) x
    JOIN hotspot_zones z USING (cluster_id) JOIN road_nodes n USING (node_id)
), best AS (
    SELECT cluster_id, arg_min(node_id, (d, node_id)) AS node_id, min(d) AS distance_m FROM dists GROUP BY cluster_id
), deg AS (
    SELECT node_id, count(*) AS degree FROM (SELECT src AS node_id FROM road_edges UNION ALL SELECT dst FROM road_edges) GROUP BY node_id
)
SELECT b.cluster_id, b.node_id, b.distance_m, coalesce(deg.degree, 0) AS degree
FROM best b LEFT JOIN deg ON b.node_id = deg.node_id
