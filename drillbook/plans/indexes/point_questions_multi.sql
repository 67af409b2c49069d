-- uses: question_narrow
SELECT
    granularity,
    row_key,
    count(*) AS n_questions,
    string_agg(question_id::VARCHAR, ',' ORDER BY question_id) AS questions
FROM (
    SELECT 'subject:point', concat_ws(':', subject, point_id), question_id FROM question_narrow
    UNION ALL
    SELECT 'subject:year:point', concat_ws(':', subject, exam_year, point_id), question_id FROM question_narrow
    UNION ALL
    SELECT 'subject:area:point', concat_ws(':', subject, area, point_id), question_id FROM question_narrow
    UNION ALL
    SELECT 'subject:year:area:point', concat_ws(':', subject, exam_year, area, point_id), question_id
    FROM question_narrow
) entries (granularity, row_key, question_id)
GROUP BY granularity, row_key
