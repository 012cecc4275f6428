SELECT row_id, severity FROM impact
