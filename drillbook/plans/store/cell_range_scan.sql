-- uses: cell_latest
SELECT r.read_id, c.row_key, max(c.cell_value) FILTER (c.qualifier = r.qualifier) AS cell_value
FROM store_reads r
JOIN cell_latest c USING (store_table, col_family)
WHERE r.op = 'scan' AND c.row_key >= r.row_key AND (coalesce(r.stop_key, '') = '' OR c.row_key < r.stop_key)
GROUP BY r.read_id, c.row_key
