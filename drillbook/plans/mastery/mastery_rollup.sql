-- uses: behaviour_events, valid_questions
SELECT
    user_id,
    point_id,
    count(*) FILTER (category = 'finish') AS n_finish,
    count(*) FILTER (category = 'wrong') AS n_wrong,
    count(*) FILTER (category = 'collect') AS n_collect,
    n_wrong / count(*) AS wrong_rate,
    (wrong_rate > 0.3)::INT AS is_weak
FROM behaviour_events
JOIN (SELECT DISTINCT question_id, unnest(points) AS point_id FROM valid_questions) USING (question_id)
WHERE point_id IS NOT NULL
GROUP BY user_id, point_id
HAVING n_finish + n_wrong > 0
