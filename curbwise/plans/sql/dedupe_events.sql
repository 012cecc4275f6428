SELECT row_id, latitude, longitude, vehicle_number, created_ts FROM deduped
