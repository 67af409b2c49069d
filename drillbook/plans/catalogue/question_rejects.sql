-- uses: integer_legacy_questions
SELECT
    source_table,
    question_id,
    CASE
        WHEN question_id IS NULL THEN 'no_id'
        WHEN points IS NULL THEN 'no_points'
        WHEN len(points) < 3 THEN 'short_path'
        WHEN exam_year IS NULL THEN 'no_year'
        WHEN area IS NULL THEN 'no_area'
        WHEN subject IS NULL AND source_table = 'questions' THEN 'no_subject'
    END AS reason
FROM (
    SELECT 'questions' AS source_table, * FROM questions
    UNION ALL BY NAME
    SELECT 'legacy_questions' AS source_table, * FROM integer_legacy_questions
)
WHERE reason IS NOT NULL
