-- uses: behaviour_events, question_point_map
SELECT
    question_id,
    CASE WHEN question_id IN (SELECT question_id FROM questions) THEN 'invalid' ELSE 'unknown' END AS reason,
    count(*) FILTER (category = 'finish') AS n_finish,
    count(*) FILTER (category = 'wrong') AS n_wrong,
    count(*) FILTER (category = 'collect') AS n_collect,
    count(DISTINCT user_id) AS n_users
FROM behaviour_events
WHERE question_id NOT IN (SELECT question_id FROM question_point_map)
GROUP BY question_id
