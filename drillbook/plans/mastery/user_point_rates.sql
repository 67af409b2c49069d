-- uses: user_point_counts, question_point_map
SELECT
    user_id,
    point_key,
    subject,
    exam_year,
    area,
    point_id,
    coalesce(f.n_events, 0) AS n_finish,
    coalesce(w.n_events, 0) AS n_wrong,
    coalesce(c.n_events, 0) AS n_collect,
    n_wrong / (n_finish + n_wrong + n_collect) AS wrong_rate
FROM (SELECT * FROM user_point_counts WHERE category = 'finish') f
FULL JOIN (SELECT * FROM user_point_counts WHERE category = 'wrong') w USING (user_id, point_key)
LEFT JOIN (SELECT * FROM user_point_counts WHERE category = 'collect') c USING (user_id, point_key)
JOIN (SELECT DISTINCT point_key, subject, exam_year, area, point_id FROM question_point_map) USING (point_key)
