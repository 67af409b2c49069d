-- uses: question_narrow
SELECT granularity, row_key, count(*) AS n_points, string_agg(point_id::VARCHAR, ',' ORDER BY point_id) AS points
FROM (
    SELECT 'subject', subject::VARCHAR, point_id FROM question_narrow
    UNION
    SELECT 'subject:year', concat_ws(':', subject, exam_year), point_id FROM question_narrow
    UNION
    SELECT 'subject:area', concat_ws(':', subject, area), point_id FROM question_narrow
    UNION
    SELECT 'subject:year:area', concat_ws(':', subject, exam_year, area), point_id FROM question_narrow
) entries (granularity, row_key, point_id)
GROUP BY granularity, row_key
