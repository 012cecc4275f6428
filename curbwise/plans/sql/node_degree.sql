-- standalone
SELECT n.node_id,
    coalesce((SELECT count(*) FROM road_edges e WHERE e.src = n.node_id), 0) AS out_degree,
    coalesce((SELECT count(*) FROM road_edges e WHERE e.dst = n.node_id), 0) AS in_degree,
    coalesce((SELECT count(*) FROM road_edges e WHERE e.src = n.node_id), 0)
        + coalesce((SELECT count(*) FROM road_edges e WHERE e.dst = n.node_id), 0) AS degree
FROM road_nodes n
