-- uses: weak_points_job, cell_latest
SELECT
    row_key,
    col_family,
    qualifier,
    coalesce(fresh.cell_value, served.cell_value) AS cell_value,
    CASE
        WHEN served.cell_value IS NULL THEN 'inserted'
        WHEN fresh.cell_value IS NULL THEN 'kept'
        WHEN fresh.cell_value = served.cell_value THEN 'unchanged'
        ELSE 'updated'
    END AS outcome
FROM weak_points_job fresh
FULL JOIN (SELECT * FROM cell_latest WHERE store_table = 'grasp') served USING (row_key, col_family, qualifier)
