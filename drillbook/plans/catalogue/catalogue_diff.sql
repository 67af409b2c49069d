-- uses: valid_questions, question_narrow
WITH value_sets AS (
    SELECT
        side,
        question_id,
        list_sort(list(DISTINCT subject)) AS subjects,
        list_sort(list(DISTINCT exam_year)) AS exam_years,
        list_sort(list(DISTINCT area)) AS areas,
        list_sort(list(DISTINCT topic_id)) AS topics
    FROM (
        SELECT 'current' AS side, question_id, subject, exam_year, area, topic_id FROM valid_questions
        UNION ALL
        SELECT 'legacy', * FROM question_narrow
    )
    GROUP BY side, question_id
),
compared AS (
    SELECT
        question_id,
        CASE
            WHEN l.side IS NULL THEN 'only_current'
            WHEN c.side IS NULL THEN 'only_legacy'
            ELSE 'differs'
        END AS status,
        concat_ws(
            ',',
            CASE WHEN c.subjects <> l.subjects THEN 'subject' END,
            CASE WHEN c.exam_years <> l.exam_years THEN 'exam_year' END,
            CASE WHEN c.areas <> l.areas THEN 'area' END,
            CASE WHEN c.topics <> l.topics THEN 'point' END
        ) AS fields
    FROM (SELECT * FROM value_sets WHERE side = 'current') c
    FULL JOIN (SELECT * FROM value_sets WHERE side = 'legacy') l USING (question_id)
)
SELECT question_id, status, nullif(fields, '') AS changed FROM compared WHERE status <> 'differs' OR fields <> ''
