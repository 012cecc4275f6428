SELECT * FROM zone_stats
