-- uses: list_tokens
SELECT
    user_id,
    count(*) FILTER (category = 'finish') AS n_finish,
    count(*) FILTER (category = 'wrong') AS n_wrong,
    n_wrong / count(*) AS wrong_rate
FROM list_tokens
WHERE category <> 'collect' AND user_id IS NOT NULL AND NOT is_blank
GROUP BY user_id
