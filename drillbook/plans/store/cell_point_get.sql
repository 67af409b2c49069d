-- uses: cell_latest
SELECT store_table, row_key, col_family, qualifier, cell_value, n_reads
FROM cell_latest
JOIN (SELECT store_table, row_key, count(*) AS n_reads FROM store_reads WHERE op = 'get' GROUP BY ALL)
    USING (store_table, row_key)
