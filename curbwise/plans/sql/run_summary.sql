SELECT
    (SELECT count(*) FROM ingested WHERE created_ts IS NOT NULL) AS raw_rows,
    (SELECT count(*) FROM valid) AS after_cleaning,
    (SELECT count(*) FROM scored) AS congestion_relevant_rows,
    (SELECT count(*) FROM scored) AS clustered_rows,
    (SELECT count(DISTINCT cluster_id) FROM scored) AS n_grid_cells_touched,
    (SELECT count(*) FROM hotspot_zones) AS n_qualifying_hotspot_zones,
    (SELECT coalesce(sum(is_intersection), 0) FROM hotspot_zones) AS n_intersection_chokepoints,
    (SELECT strftime(min(date), '%Y-%m-%d') FROM clean) AS date_range_start,
    (SELECT strftime(max(date), '%Y-%m-%d') FROM clean) AS date_range_end
