SELECT row_id, created_ts, cluster_id, labels, vehicle_number, vehicle_type, police_station, hour, dow, date, cis
FROM scored
