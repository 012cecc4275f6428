SELECT vehicle_type, count(*) AS count FROM scored WHERE vehicle_type IS NOT NULL GROUP BY vehicle_type
