-- uses: weak_points_job, point_questions_job, subject_points_job
SELECT
    store_table,
    row_key,
    col_family,
    qualifier,
    arg_max(cell_value, version_ts) AS cell_value,
    max(version_ts) AS version_ts,
    least(count(DISTINCT version_ts), 10) AS n_versions
FROM (
    SELECT * FROM store_cells WHERE store_table IN ('grasp', 'point_question', 'subject_point')
    UNION ALL BY NAME
    SELECT *, (SELECT coalesce(max(version_ts), '1970-01-01') + INTERVAL 1 SECOND FROM store_cells) AS version_ts
    FROM (
        SELECT 'grasp' AS store_table, * FROM weak_points_job
        UNION ALL
        SELECT 'point_question', * FROM point_questions_job
        UNION ALL
        SELECT 'subject_point', * FROM subject_points_job
    )
)
GROUP BY store_table, row_key, col_family, qualifier
