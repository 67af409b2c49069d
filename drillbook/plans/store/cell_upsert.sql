-- uses: cell_latest, put_entries
SELECT store_table, row_key, col_family, qualifier, cell_value, mutation_id
FROM (SELECT * FROM cell_latest UNION ALL BY NAME SELECT * FROM put_entries)
QUALIFY row_number() OVER (
    PARTITION BY store_table, row_key, col_family, qualifier ORDER BY mutation_id DESC NULLS LAST, entry_no DESC
) = 1
