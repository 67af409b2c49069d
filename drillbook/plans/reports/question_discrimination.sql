-- uses: behaviour_events
WITH attempts AS (
    SELECT user_id, question_id, count(*) AS n_answers, count(*) FILTER (category = 'finish') AS n_right
    FROM behaviour_events
    WHERE category <> 'collect'
    GROUP BY user_id, question_id
),
graded AS (
    SELECT
        *,
        sum(n_answers) OVER (PARTITION BY user_id) - n_answers AS n_other_answers,
        2 * (sum(n_right) OVER (PARTITION BY user_id) - n_right) > n_other_answers AS is_strong
    FROM attempts
)
SELECT
    question_id,
    count(*) FILTER (is_strong) AS n_strong_users,
    count(*) FILTER (NOT is_strong) AS n_other_users,
    sum(n_right) FILTER (is_strong) / sum(n_answers) FILTER (is_strong) AS strong_right_share,
    sum(n_right) FILTER (NOT is_strong) / sum(n_answers) FILTER (NOT is_strong) AS other_right_share,
    strong_right_share - other_right_share AS discrimination
FROM graded
WHERE n_other_answers > 0
GROUP BY question_id
HAVING n_strong_users >= 5 AND n_other_users >= 5
