-- uses: point_questions_job, subject_points_job
SELECT 'point_question' AS store_table, row_key, cell_value FROM point_questions_job
UNION ALL
SELECT 'subject_point', row_key, cell_value FROM subject_points_job
