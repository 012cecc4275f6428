SELECT row_id, lat_idx, lon_idx, cluster_id,
    (CAST(lat_idx AS DOUBLE) + 0.5) * CAST('0.0013513513513513514' AS DOUBLE) AS cell_centroid_lat,
    (CAST(lon_idx AS DOUBLE) + 0.5) * CAST('0.0013868974429640426' AS DOUBLE) AS cell_centroid_lon
FROM scored
