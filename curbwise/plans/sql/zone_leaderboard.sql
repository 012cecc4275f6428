SELECT priority_rank, cluster_id,
    CASE WHEN sample_location IS NULL THEN NULL
         WHEN strpos(sample_location, ',') = 0 THEN sample_location
         ELSE array_to_string(string_split(sample_location, ',')[1:2], ',') END AS short_location,
    priority_tier, EPI, is_intersection
FROM hotspot_zones ORDER BY priority_rank LIMIT 200
