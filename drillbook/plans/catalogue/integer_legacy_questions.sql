-- All legacy documents with every number cut toward zero; nulls stay.
SELECT
    numbers[1] AS question_id,
    numbers[2] AS subject,
    numbers[3] AS exam_year,
    numbers[4] AS area,
    CASE WHEN has_points THEN numbers[5:] END AS points,
    points_name
FROM (
    SELECT
        points IS NOT NULL AS has_points,
        points_name,
        list_transform(
            list_concat([question_id, subject, exam_year, area], points),
            lambda x: CASE
                WHEN isnan(x) THEN 0
                WHEN x >= 9223372036854775807 THEN 9223372036854775807
                WHEN x <= -9223372036854775807 THEN -9223372036854775807 - 1
                ELSE trunc(x)::BIGINT
            END
        ) AS numbers
    FROM legacy_questions
)
