SELECT r.read_id, r.row_key, max(c.version_ts) AS version_ts, arg_max(c.cell_value, c.version_ts) AS cell_value
FROM store_reads r
LEFT JOIN (
    SELECT * FROM store_cells
    WHERE store_table = 'accuracy' AND col_family = 'accuracy_result' AND qualifier = 'accuracy'
) c ON c.row_key = r.row_key AND c.version_ts <= r.read_at
WHERE r.op = 'get' AND r.store_table = 'accuracy'
GROUP BY r.read_id, r.row_key
