SELECT d.dow,
    coalesce(sum(cis_h) FILTER (WHERE hour = 0), 0) / 100.0 AS h0, coalesce(sum(cis_h) FILTER (WHERE hour = 1), 0) / 100.0 AS h1,
    coalesce(sum(cis_h) FILTER (WHERE hour = 2), 0) / 100.0 AS h2, coalesce(sum(cis_h) FILTER (WHERE hour = 3), 0) / 100.0 AS h3,
    coalesce(sum(cis_h) FILTER (WHERE hour = 4), 0) / 100.0 AS h4, coalesce(sum(cis_h) FILTER (WHERE hour = 5), 0) / 100.0 AS h5,
    coalesce(sum(cis_h) FILTER (WHERE hour = 6), 0) / 100.0 AS h6, coalesce(sum(cis_h) FILTER (WHERE hour = 7), 0) / 100.0 AS h7,
    coalesce(sum(cis_h) FILTER (WHERE hour = 8), 0) / 100.0 AS h8, coalesce(sum(cis_h) FILTER (WHERE hour = 9), 0) / 100.0 AS h9,
    coalesce(sum(cis_h) FILTER (WHERE hour = 10), 0) / 100.0 AS h10, coalesce(sum(cis_h) FILTER (WHERE hour = 11), 0) / 100.0 AS h11,
    coalesce(sum(cis_h) FILTER (WHERE hour = 12), 0) / 100.0 AS h12, coalesce(sum(cis_h) FILTER (WHERE hour = 13), 0) / 100.0 AS h13,
    coalesce(sum(cis_h) FILTER (WHERE hour = 14), 0) / 100.0 AS h14, coalesce(sum(cis_h) FILTER (WHERE hour = 15), 0) / 100.0 AS h15,
    coalesce(sum(cis_h) FILTER (WHERE hour = 16), 0) / 100.0 AS h16, coalesce(sum(cis_h) FILTER (WHERE hour = 17), 0) / 100.0 AS h17,
    coalesce(sum(cis_h) FILTER (WHERE hour = 18), 0) / 100.0 AS h18, coalesce(sum(cis_h) FILTER (WHERE hour = 19), 0) / 100.0 AS h19,
    coalesce(sum(cis_h) FILTER (WHERE hour = 20), 0) / 100.0 AS h20, coalesce(sum(cis_h) FILTER (WHERE hour = 21), 0) / 100.0 AS h21,
    coalesce(sum(cis_h) FILTER (WHERE hour = 22), 0) / 100.0 AS h22, coalesce(sum(cis_h) FILTER (WHERE hour = 23), 0) / 100.0 AS h23
FROM (SELECT CAST(range AS INTEGER) AS dow FROM range(7)) d LEFT JOIN scored s ON s.dow = d.dow
GROUP BY d.dow
