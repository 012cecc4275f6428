SELECT police_station, count(*) AS total_violations, CAST(sum(cis_h) AS DOUBLE) / 100.0 AS total_CIS,
    count(DISTINCT cluster_id) AS n_hotspot_zones
FROM scored WHERE police_station IS NOT NULL GROUP BY police_station
