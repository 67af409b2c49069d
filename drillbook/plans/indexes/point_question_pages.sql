-- uses: question_narrow
SELECT
    concat_ws(':', subject, area, point_id) AS row_key,
    page_no,
    count(*) AS n_questions,
    string_agg(question_id::VARCHAR, ',' ORDER BY question_id) AS questions
FROM (
    SELECT *, (row_number() OVER (PARTITION BY subject, area, point_id ORDER BY question_id) - 1) // 1000 AS page_no
    FROM question_narrow
)
GROUP BY row_key, page_no
