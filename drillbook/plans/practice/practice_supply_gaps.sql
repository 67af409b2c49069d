-- uses: weak_topics, open_offers, question_narrow
SELECT
    d.subject,
    d.area,
    d.point_id,
    n_weak_users,
    coalesce(n_indexed, 0) AS n_questions,
    n_weak_users - coalesce(n_supplied, 0) AS n_exhausted
FROM (SELECT subject, area, point_id, count(DISTINCT user_id) AS n_weak_users FROM weak_topics GROUP BY ALL) d
LEFT JOIN (SELECT subject, area, point_id, count(DISTINCT question_id) AS n_indexed FROM question_narrow GROUP BY ALL)
    USING (subject, area, point_id)
LEFT JOIN (SELECT subject, area, point_id, count(DISTINCT user_id) AS n_supplied FROM open_offers GROUP BY ALL)
    USING (subject, area, point_id)
