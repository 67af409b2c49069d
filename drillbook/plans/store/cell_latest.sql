SELECT store_table, row_key, col_family, qualifier, cell_value, version_ts
FROM store_cells
QUALIFY row_number() OVER (PARTITION BY store_table, row_key, col_family, qualifier ORDER BY version_ts DESC) = 1
