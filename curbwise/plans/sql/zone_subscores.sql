SELECT cluster_id, score_volume, score_persistence, score_severity, EPI FROM epi
