-- uses: behaviour_events
SELECT
    user_id,
    question_id,
    count(*) FILTER (category = 'wrong') AS n_wrong,
    max(saved_at) FILTER (category = 'wrong') AS last_wrong_at,
    bool_or(category = 'collect') AS is_collected
FROM behaviour_events
GROUP BY user_id, question_id
HAVING n_wrong > 0
    AND coalesce(max(saved_at) FILTER (category = 'finish'), '-infinity') <= coalesce(last_wrong_at, '-infinity')
