-- Expected-result SQL (DuckDB) of the cleaning and scoring stages, used by the
-- tests to check the Spark jobs. Each query file continues this WITH list.
WITH ingested AS (
    SELECT
        row_id, latitude, longitude,
        CASE WHEN regexp_full_match(created_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}')
            THEN try_strptime(substr(created_datetime, 1, 19), '%Y-%m-%d %H:%M:%S')
                 - to_minutes((CASE WHEN substr(created_datetime, 20, 1) = '+' THEN 1 ELSE -1 END)
                    * (CAST(substr(created_datetime, 21, 2) AS INTEGER) * 60 + CAST(substr(created_datetime, 24, 2) AS INTEGER)))
        END AS created_ts,
        CASE WHEN regexp_full_match(modified_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}')
            THEN try_strptime(substr(modified_datetime, 1, 19), '%Y-%m-%d %H:%M:%S')
                 - to_minutes((CASE WHEN substr(modified_datetime, 20, 1) = '+' THEN 1 ELSE -1 END)
                    * (CAST(substr(modified_datetime, 21, 2) AS INTEGER) * 60 + CAST(substr(modified_datetime, 24, 2) AS INTEGER)))
        END AS modified_ts,
        vehicle_number, vehicle_type, violation_type, validation_status,
        police_station, location, junction_name
    FROM violations
),
parsed AS (
    SELECT
        row_id,
        CASE WHEN regexp_full_match(vt, '\[\s*(''[^'']*''|"[^"]*")(\s*,\s*(''[^'']*''|"[^"]*"))*\s*(,\s*)?\]')
              OR regexp_full_match(vt, '''[^'']*''|"[^"]*"')
            THEN list_transform(regexp_extract_all(vt, '''[^'']*''|"[^"]*"'), lambda x: substr(x, 2, length(x) - 2))
            ELSE CAST([] AS VARCHAR[])
        END AS labels
    FROM (SELECT row_id, regexp_replace(violation_type, '^\s+|\s+$', '', 'g') AS vt FROM ingested)
),
deduped AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY latitude, longitude, vehicle_number, created_ts ORDER BY row_id) AS rn
        FROM ingested WHERE created_ts IS NOT NULL)
    WHERE rn = 1
),
valid AS (
    SELECT * FROM deduped
    WHERE latitude BETWEEN 12.7 AND 13.3 AND longitude BETWEEN 77.3 AND 77.9
      AND (validation_status IS NULL OR validation_status NOT IN ('rejected', 'duplicate'))
),
clean AS (
    SELECT
        v.row_id, latitude, longitude, created_ts, vehicle_number, vehicle_type, p.labels,
        validation_status, police_station, location, junction_name,
        CAST(hour(created_ts) AS INTEGER) AS hour,
        CAST(isodow(created_ts) - 1 AS INTEGER) AS dow,
        CAST(created_ts AS DATE) AS date
    FROM valid v JOIN parsed p ON v.row_id = p.row_id
    WHERE len(p.labels) > 0
),
impact AS (
    SELECT *,
        CAST(coalesce(list_max(list_transform(labels, lambda x: CASE x
            WHEN 'DOUBLE PARKING' THEN 5
            WHEN 'PARKING OPPOSITE TO ANOTHER PARKED VEHICLE' THEN 5
            WHEN 'AGAINST ONE WAY/NO ENTRY' THEN 5
            WHEN 'PARKING IN A MAIN ROAD' THEN 4
            WHEN 'PARKING NEAR ROAD CROSSING' THEN 4
            WHEN 'PARKING NEAR TRAFFIC LIGHT OR ZEBRA CROSS' THEN 4
            WHEN 'VIOLATING LANE DISIPLINE' THEN 4
            WHEN 'JUMPING TRAFFIC SIGNAL' THEN 4
            WHEN 'OBSTRUCTING DRIVER' THEN 4
            WHEN 'WRONG PARKING' THEN 3
            WHEN 'PARKING NEAR BUSTOP/SCHOOL/HOSPITAL ETC' THEN 3
            WHEN 'PARKING OTHER THAN BUS STOP' THEN 3
            WHEN 'STOPING ON WHITE/STOP LINE' THEN 3
            WHEN 'H T V PROHIBITED' THEN 3
            WHEN 'NO PARKING' THEN 2
            WHEN 'U TURN PROHIBITED' THEN 2
            WHEN 'CARRYING LENGHTY MATERIAL' THEN 2
            WHEN 'PARKING ON FOOTPATH' THEN 1
            ELSE 0 END)), 0) AS INTEGER) AS severity,
        CASE vehicle_type
            WHEN 'SCOOTER' THEN 10 WHEN 'MOTOR CYCLE' THEN 10 WHEN 'MOPED' THEN 10
            WHEN 'PASSENGER AUTO' THEN 16
            WHEN 'VAN' THEN 18 WHEN 'MAXI-CAB' THEN 18 WHEN 'GOODS AUTO' THEN 18
            WHEN 'TEMPO' THEN 20 WHEN 'SCHOOL VEHICLE' THEN 20
            WHEN 'MINI LORRY' THEN 22 WHEN 'TRACTOR' THEN 22
            WHEN 'LGV' THEN 25
            WHEN 'TANKER' THEN 28
            WHEN 'HGV' THEN 30 WHEN 'LORRY/GOODS VEHICLE' THEN 30 WHEN 'PRIVATE BUS' THEN 30
            WHEN 'BUS (BMTC/KSRTC)' THEN 30 WHEN 'TOURIST BUS' THEN 30 WHEN 'FACTORY BUS' THEN 30
            ELSE 15 END AS vw,
        CASE WHEN hour BETWEEN 7 AND 10 OR hour BETWEEN 17 AND 19 THEN 25
             WHEN hour BETWEEN 11 AND 16 THEN 18
             WHEN hour BETWEEN 20 AND 22 THEN 12
             ELSE 6 END AS tw
    FROM clean
),
scored AS (
    SELECT *,
        CAST(severity * vw * tw AS BIGINT) AS cis_h,
        CAST(severity * vw * tw AS DOUBLE) / 100.0 AS cis,
        CAST(floor(latitude / CAST('0.0013513513513513514' AS DOUBLE)) AS BIGINT) AS lat_idx,
        CAST(floor(longitude / CAST('0.0013868974429640426' AS DOUBLE)) AS BIGINT) AS lon_idx,
        CAST(floor(latitude / CAST('0.0013513513513513514' AS DOUBLE)) AS BIGINT) || '_' || CAST(floor(longitude / CAST('0.0013868974429640426' AS DOUBLE)) AS BIGINT) AS cluster_id
    FROM impact
    WHERE severity * vw * tw > 0
),
zone_stats AS (
    SELECT
        cluster_id,
        count(*) AS total_violations,
        CAST(sum(cis_h) AS DOUBLE) / 100.0 AS total_CIS,
        CAST(sum(cis_h) AS DOUBLE) / 100.0 / count(*) AS mean_CIS,
        CAST(max(cis_h) AS DOUBLE) / 100.0 AS max_CIS,
        (CAST(any_value(lat_idx) AS DOUBLE) + 0.5) * CAST('0.0013513513513513514' AS DOUBLE) AS centroid_lat,
        (CAST(any_value(lon_idx) AS DOUBLE) + 0.5) * CAST('0.0013868974429640426' AS DOUBLE) AS centroid_lon,
        count(DISTINCT date) AS n_days_active,
        count(DISTINCT vehicle_number) AS n_unique_vehicles,
        count(*) / greatest(count(DISTINCT date), 1) AS violations_per_active_day
    FROM scored GROUP BY cluster_id
),
mode_counts AS (
    SELECT cluster_id, attr, value, count(*) AS n FROM (
        SELECT cluster_id, 'dominant_police_station' AS attr, police_station AS value FROM scored
        UNION ALL SELECT cluster_id, 'sample_location', location FROM scored
        UNION ALL SELECT cluster_id, 'sample_junction', junction_name FROM scored
        UNION ALL SELECT cluster_id, 'dominant_vehicle_type', vehicle_type FROM scored
        UNION ALL SELECT cluster_id, 'dominant_violation_type', unnest(labels) FROM scored
    ) WHERE value IS NOT NULL
    GROUP BY ALL
),
mode_pick AS (
    SELECT cluster_id, attr, value FROM (
        SELECT *, row_number() OVER (PARTITION BY cluster_id, attr ORDER BY n DESC, value COLLATE "C" ASC) AS rn
        FROM mode_counts)
    WHERE rn = 1
),
zone_modes AS (
    SELECT
        c.cluster_id,
        coalesce(max(CASE WHEN attr = 'dominant_police_station' THEN value END), 'Unknown') AS dominant_police_station,
        max(CASE WHEN attr = 'sample_location' THEN value END) AS sample_location,
        coalesce(max(CASE WHEN attr = 'sample_junction' THEN value END), 'No Junction') AS sample_junction,
        coalesce(max(CASE WHEN attr = 'dominant_vehicle_type' THEN value END), 'Unknown') AS dominant_vehicle_type,
        coalesce(max(CASE WHEN attr = 'dominant_violation_type' THEN value END), 'Unknown') AS dominant_violation_type
    FROM (SELECT DISTINCT cluster_id FROM scored) c LEFT JOIN mode_pick m ON c.cluster_id = m.cluster_id
    GROUP BY c.cluster_id
),
qualified AS (
    SELECT s.*, m.* EXCLUDE (cluster_id)
    FROM zone_stats s JOIN zone_modes m ON s.cluster_id = m.cluster_id
    WHERE total_violations >= 10 AND n_days_active >= 3
),
subscored AS (
    SELECT *,
        100.0 * (total_CIS - min(total_CIS) OVER ()) / (max(total_CIS) OVER () - min(total_CIS) OVER () + 1e-9) AS score_volume,
        100.0 * (violations_per_active_day - min(violations_per_active_day) OVER ())
            / (max(violations_per_active_day) OVER () - min(violations_per_active_day) OVER () + 1e-9) AS score_persistence,
        100.0 * (max_CIS - min(max_CIS) OVER ()) / (max(max_CIS) OVER () - min(max_CIS) OVER () + 1e-9) AS score_severity
    FROM qualified
),
epi AS (
    SELECT *, round_even((0.5 * score_volume + 0.3 * score_persistence + 0.2 * score_severity) * 100, 0) / 100 AS EPI
    FROM subscored
),
ranked AS (
    SELECT *,
        row_number() OVER (ORDER BY EPI DESC, cluster_id COLLATE "C" ASC) AS priority_rank,
        count(*) OVER () AS n_zones
    FROM epi
),
hotspot_zones AS (
    SELECT
        cluster_id, priority_rank,
        CASE WHEN priority_rank / n_zones <= 0.10 THEN 'Critical'
             WHEN priority_rank / n_zones <= 0.30 THEN 'High'
             WHEN priority_rank / n_zones <= 0.60 THEN 'Medium'
             ELSE 'Low' END AS priority_tier,
        EPI, centroid_lat, centroid_lon, sample_location, sample_junction, dominant_police_station,
        total_violations, total_CIS, mean_CIS, max_CIS, n_days_active, n_unique_vehicles,
        violations_per_active_day, dominant_violation_type, dominant_vehicle_type,
        CAST(priority_rank <= 10 AS INTEGER) AS is_intersection
    FROM ranked
)
