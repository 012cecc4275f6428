SELECT cluster_id, dominant_violation_type FROM zone_modes
