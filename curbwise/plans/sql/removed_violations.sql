SELECT i.row_id,
    CASE WHEN i.created_ts IS NULL THEN 'undated'
         WHEN d.row_id IS NULL THEN 'duplicate'
         WHEN NOT coalesce(i.latitude BETWEEN 12.7 AND 13.3 AND i.longitude BETWEEN 77.3 AND 77.9, false) THEN 'outside_box'
         WHEN i.validation_status IN ('rejected', 'duplicate') THEN 'invalid_status'
         WHEN len(p.labels) = 0 THEN 'no_labels'
         ELSE 'no_impact' END AS reason
FROM ingested i
LEFT JOIN deduped d ON i.row_id = d.row_id
JOIN parsed p ON i.row_id = p.row_id
WHERE i.row_id NOT IN (SELECT row_id FROM scored)
