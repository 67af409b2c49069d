SELECT DISTINCT
    store_table,
    row_key,
    col_family,
    qualifier,
    version_ts,
    (dense_rank() OVER (PARTITION BY store_table, row_key, col_family, qualifier ORDER BY version_ts DESC))::INT
        AS version_no,
    cell_value
FROM store_cells
QUALIFY version_no <= 10
