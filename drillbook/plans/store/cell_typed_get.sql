-- uses: cell_typed_record
SELECT
    read_id,
    row_key,
    row_key IN (SELECT row_key FROM store_cells WHERE store_table = 'accuracy') AS is_found,
    record.* EXCLUDE (row_key)
FROM store_reads LEFT JOIN cell_typed_record record USING (row_key)
WHERE op = 'get' AND store_table = 'accuracy'
