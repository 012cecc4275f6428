SELECT cluster_id, dominant_police_station, sample_location, sample_junction, dominant_vehicle_type FROM zone_modes
