-- uses: valid_questions, valid_legacy_questions
SELECT
    question_id,
    origin,
    concat_ws(':', subject, exam_year, area, coalesce(points[-1], 0)) AS point_key,
    array_to_string(list_transform(points, lambda x: coalesce(x, 0)), '/') AS point_path
FROM (
    SELECT 'current' AS origin, question_id, subject, exam_year, area, points FROM valid_questions
    UNION ALL
    SELECT 'legacy', * FROM valid_legacy_questions
)
QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY origin, point_key DESC, point_path DESC) = 1
