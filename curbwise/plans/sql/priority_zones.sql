SELECT * FROM hotspot_zones WHERE priority_tier IN ('Critical', 'High')
