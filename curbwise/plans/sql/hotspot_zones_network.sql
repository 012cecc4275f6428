, top50 AS (
    SELECT * FROM hotspot_zones ORDER BY priority_rank LIMIT 50
), box AS (
    SELECT min(centroid_lat) - 0.005 AS lat_min, max(centroid_lat) + 0.005 AS lat_max,
        min(centroid_lon) - 0.005 AS lon_min, max(centroid_lon) + 0.005 AS lon_max FROM top50
), scoped AS (
    SELECT n.* FROM road_nodes n, box b
    WHERE n.lat BETWEEN b.lat_min AND b.lat_max AND n.lon BETWEEN b.lon_min AND b.lon_max
), sedges AS (
    SELECT e.* FROM road_edges e
    WHERE e.src IN (SELECT node_id FROM scoped) AND e.dst IN (SELECT node_id FROM scoped)
), deg AS (
    SELECT node_id, count(*) AS degree FROM (SELECT src AS node_id FROM sedges UNION ALL SELECT dst FROM sedges) GROUP BY node_id
), dists AS (
    SELECT t.cluster_id, s.node_id,
        sin(radians(s.lat - t.centroid_lat) / 2) ^ 2
        + cos(radians(t.centroid_lat)) * cos(radians(s.lat)) * sin(radians(s.lon - t.centroid_lon) / 2) ^ 2 AS h
    FROM top50 t, scoped s
), near AS (
    SELECT cluster_id, arg_min(node_id, (2 * 6371000.0 * atan2(sqrt(h), sqrt(1 - h)), node_id)) AS node_id
    FROM dists GROUP BY cluster_id
), flags AS (
    SELECT near.cluster_id, coalesce(deg.degree, 0) > 2 AS f FROM near LEFT JOIN deg ON near.node_id = deg.node_id
)
SELECT hz.* EXCLUDE (is_intersection), CAST(coalesce(flags.f, false) AS INTEGER) AS is_intersection
FROM hotspot_zones hz LEFT JOIN flags ON hz.cluster_id = flags.cluster_id
