-- The usable legacy documents as integers, with 0 for a null subject or point.
-- uses: integer_legacy_questions
SELECT
    question_id,
    coalesce(subject, 0) AS subject,
    exam_year,
    area,
    list_transform(points, lambda x: coalesce(x, 0)) AS points
FROM integer_legacy_questions
WHERE question_id IS NOT NULL AND len(points) > 2 AND exam_year IS NOT NULL AND area IS NOT NULL
