-- uses: cell_latest
WITH targets AS (
    SELECT store_table, row_key, col_family, qualifier, arg_max(cell_value, version_ts) AS target
    FROM store_cells WHERE version_ts <= TIMESTAMP '2024-03-25 00:00:00' GROUP BY ALL
),
cells AS (
    SELECT *, bool_or(target IS NULL) OVER (PARTITION BY store_table, row_key) AS is_deleted
    FROM cell_latest LEFT JOIN targets USING (store_table, row_key, col_family, qualifier)
)
SELECT store_table, row_key, 'put' AS op, col_family, qualifier, target AS cell_value
FROM cells WHERE target IS NOT NULL AND (is_deleted OR target <> cells.cell_value)
UNION
SELECT store_table, row_key, 'delete', NULL, NULL, NULL FROM cells WHERE is_deleted
