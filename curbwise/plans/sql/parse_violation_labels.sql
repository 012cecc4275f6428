SELECT row_id, labels, CAST(len(labels) AS INTEGER) AS n_labels FROM parsed
