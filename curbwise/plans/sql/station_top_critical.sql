SELECT * FROM (
    SELECT dominant_police_station,
        CAST(row_number() OVER (PARTITION BY dominant_police_station ORDER BY priority_rank) AS INTEGER) AS station_rank,
        cluster_id, priority_rank, EPI, centroid_lat, centroid_lon
    FROM hotspot_zones WHERE priority_tier IN ('Critical', 'High'))
WHERE station_rank <= 10
