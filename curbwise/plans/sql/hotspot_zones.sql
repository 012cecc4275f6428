SELECT * FROM hotspot_zones
