SELECT priority_tier, count(*) AS n_zones, min(EPI) AS min_EPI, max(EPI) AS max_EPI
FROM hotspot_zones GROUP BY priority_tier
