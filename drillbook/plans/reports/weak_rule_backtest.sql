-- uses: mapped_events
SELECT
    subject,
    is_weak,
    count(*) AS n_pairs,
    count(n_answers) AS n_revisited,
    coalesce(sum(n_answers), 0)::BIGINT AS n_later,
    sum(n_wrong) / sum(n_answers) AS later_wrong_share
FROM (
    SELECT user_id, point_key, subject, (10 * count(*) FILTER (category = 'wrong') > 3 * count(*))::INT AS is_weak
    FROM mapped_events
    WHERE saved_at < '2024-04-01'
    GROUP BY user_id, point_key, subject
    HAVING bool_or(category <> 'collect')
)
LEFT JOIN (
    SELECT user_id, point_key, count(*) AS n_answers, count(*) FILTER (category = 'wrong') AS n_wrong
    FROM mapped_events
    WHERE saved_at >= '2024-04-01' AND category <> 'collect'
    GROUP BY user_id, point_key
) USING (user_id, point_key)
GROUP BY subject, is_weak
