-- uses: behaviour_events
WITH flagged AS (
    SELECT *, saved_at > lag(saved_at) OVER (PARTITION BY user_id ORDER BY saved_at) + INTERVAL 30 MINUTE AS is_new
    FROM behaviour_events
    WHERE category <> 'collect' AND saved_at IS NOT NULL
)
SELECT
    user_id,
    min(saved_at) AS started_at,
    max(saved_at) AS ended_at,
    count(*) FILTER (category = 'finish') AS n_finish,
    count(*) FILTER (category = 'wrong') AS n_wrong
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY user_id ORDER BY saved_at) AS session_no FROM flagged)
GROUP BY user_id, session_no
