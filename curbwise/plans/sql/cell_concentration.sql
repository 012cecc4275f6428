SELECT count(*) AS n_cells, max(n) AS max_cell_rows, max(n) / sum(n) AS max_cell_share
FROM (SELECT cluster_id, count(*) AS n FROM scored GROUP BY cluster_id)
