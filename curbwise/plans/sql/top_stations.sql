SELECT CAST(row_number() OVER (ORDER BY total_h DESC, police_station) AS INTEGER) AS rank, police_station,
    total_violations, CAST(floor(total_h / 100.0 + 0.5) AS BIGINT) AS total_cis_rounded
FROM (SELECT police_station, count(*) AS total_violations, sum(cis_h) AS total_h
      FROM scored WHERE police_station IS NOT NULL GROUP BY police_station)
QUALIFY rank <= 10
