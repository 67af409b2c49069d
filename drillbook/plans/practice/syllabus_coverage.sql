-- uses: behaviour_events, question_narrow
WITH practised AS (
    SELECT DISTINCT user_id, subject, area, point_id, true AS is_practised
    FROM behaviour_events JOIN question_narrow USING (question_id)
    WHERE category <> 'collect'
)
SELECT
    user_id,
    subject,
    area,
    count(*) AS n_points,
    count(is_practised) AS n_practised,
    n_practised / n_points AS coverage,
    min(point_id) FILTER (is_practised IS NULL) AS next_point_id
FROM (SELECT DISTINCT user_id, subject, area FROM practised)
JOIN (SELECT DISTINCT subject, area, point_id FROM question_narrow) USING (subject, area)
LEFT JOIN practised USING (user_id, subject, area, point_id)
GROUP BY user_id, subject, area
