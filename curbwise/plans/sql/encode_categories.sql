, zone_hours AS (
    SELECT cluster_id, date, hour, police_station, count(*) AS violation_count, sum(cis_h) AS sum_h
    FROM scored WHERE police_station IS NOT NULL GROUP BY ALL
), zone_hour_types AS (
    SELECT *, row_number() OVER (PARTITION BY cluster_id, date, hour, police_station ORDER BY n DESC, vehicle_type) AS rn
    FROM (SELECT cluster_id, date, hour, police_station, vehicle_type, count(*) AS n
          FROM scored WHERE police_station IS NOT NULL AND vehicle_type IS NOT NULL
          GROUP BY cluster_id, date, hour, police_station, vehicle_type)
), series AS (
    SELECT z.cluster_id, z.date, z.hour, CAST(isodow(z.date) - 1 AS INTEGER) AS dow,
        CAST(isodow(z.date) - 1 >= 5 AS INTEGER) AS is_weekend, z.police_station,
        CAST(sum_h AS DOUBLE) / 100.0 AS total_cis, violation_count, coalesce(t.vehicle_type, 'OTHERS') AS dominant_vehicle
    FROM zone_hours z LEFT JOIN zone_hour_types t
      ON z.cluster_id = t.cluster_id AND z.date = t.date AND z.hour = t.hour AND z.police_station = t.police_station AND t.rn = 1
), lags AS (
    SELECT *,
        coalesce(lag(total_cis, 1) OVER w, 0.0) AS lag_1h_cis,
        coalesce(lag(total_cis, 24) OVER w, 0.0) AS lag_24h_cis
    FROM series WINDOW w AS (PARTITION BY cluster_id ORDER BY date, hour, police_station)
), positioned AS (
    SELECT *, row_number() OVER (ORDER BY date, hour, cluster_id, police_station) - 1 AS position,
        count(*) OVER () AS N
    FROM series
), folds AS (
    SELECT *, N // 6 AS t,
        CASE WHEN N // 6 > 0 AND position >= N - 5 * (N // 6) THEN CAST((position - (N - 5 * (N // 6))) // (N // 6) AS INTEGER) END AS validate_fold
    FROM positioned
), codes AS (
    SELECT 'police_station' AS column_name, value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS code
        FROM (SELECT DISTINCT police_station AS value FROM series)
    UNION ALL
    SELECT 'dominant_vehicle', value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER)
        FROM (SELECT DISTINCT dominant_vehicle AS value FROM series)
    UNION ALL
    SELECT 'cluster_id', value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER)
        FROM (SELECT DISTINCT cluster_id AS value FROM series)
), features AS (
    SELECT l.cluster_id, l.date, l.hour, l.police_station,
        sin(2 * pi() * l.hour / 24) AS hour_sin, cos(2 * pi() * l.hour / 24) AS hour_cos,
        sin(2 * pi() * l.dow / 7) AS dow_sin, cos(2 * pi() * l.dow / 7) AS dow_cos,
        l.is_weekend, l.lag_1h_cis, l.lag_24h_cis,
        CAST(month(l.date) IN (4, 5, 9, 10, 11) AS INTEGER) AS is_monsoon,
        cp.code AS police_station_enc, cv.code AS vehicle_type_enc, cc.code AS cluster_id_enc,
        l.total_cis
    FROM lags l
    JOIN codes cp ON cp.column_name = 'police_station' AND cp.value = l.police_station
    JOIN codes cv ON cv.column_name = 'dominant_vehicle' AND cv.value = l.dominant_vehicle
    JOIN codes cc ON cc.column_name = 'cluster_id' AND cc.value = l.cluster_id
)
SELECT * FROM codes
