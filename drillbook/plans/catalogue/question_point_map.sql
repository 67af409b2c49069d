-- uses: valid_questions
SELECT question_id, subject, exam_year, area, point_id, point_key
FROM valid_questions
QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY point_key DESC) = 1
