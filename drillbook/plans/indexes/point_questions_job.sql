-- uses: question_narrow
SELECT
    concat_ws(':', subject, area, point_id) AS row_key,
    'question_info' AS col_family,
    'questions' AS qualifier,
    string_agg(question_id::VARCHAR, ',' ORDER BY question_id) AS cell_value
FROM question_narrow
GROUP BY row_key
