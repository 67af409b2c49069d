-- uses: mapped_events
SELECT
    subject,
    point_id,
    (row_number() OVER (PARTITION BY subject, point_id ORDER BY wrong_share DESC, n_answers DESC, question_id))::INT
        AS place,
    question_id,
    n_users,
    n_answers,
    wrong_share
FROM (
    SELECT
        subject,
        point_id,
        question_id,
        count(DISTINCT user_id) AS n_users,
        count(*) AS n_answers,
        count(*) FILTER (category = 'wrong') / count(*) AS wrong_share
    FROM mapped_events
    WHERE category <> 'collect'
    GROUP BY ALL
)
WHERE n_users >= 10
QUALIFY place <= 5
