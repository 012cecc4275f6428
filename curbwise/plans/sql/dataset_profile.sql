SELECT min(date) AS date_start, max(date) AS date_end, count(DISTINCT police_station) AS n_police_stations FROM clean
