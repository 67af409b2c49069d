-- uses: put_entries
WITH surviving AS (
    SELECT store_table, row_key, col_family, qualifier, version_ts, cell_value
    FROM (SELECT * FROM store_cells UNION ALL BY NAME SELECT * FROM put_entries) v
    WHERE NOT EXISTS (
        SELECT 1 FROM store_mutations d
        WHERE d.op = 'delete' AND d.store_table = v.store_table AND d.row_key = v.row_key
            AND d.version_ts >= v.version_ts
    )
    QUALIFY row_number() OVER (
        PARTITION BY store_table, row_key, col_family, qualifier, version_ts
        ORDER BY mutation_id DESC NULLS LAST, entry_no DESC
    ) = 1
)
SELECT * FROM surviving
QUALIFY row_number() OVER (PARTITION BY store_table, row_key, col_family, qualifier ORDER BY version_ts DESC) <= 10
