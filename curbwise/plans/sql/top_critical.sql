SELECT CAST(row_number() OVER (ORDER BY priority_rank) AS INTEGER) AS stop_rank,
    cluster_id, priority_rank, EPI, centroid_lat, centroid_lon, sample_location, total_CIS
FROM (SELECT * FROM hotspot_zones WHERE priority_tier = 'Critical' ORDER BY priority_rank LIMIT 10)
