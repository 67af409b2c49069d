-- uses: user_point_rates
SELECT
    subject,
    exam_year,
    area,
    count(*) AS n_pairs,
    count(*) FILTER (wrong_rate > 0.3) AS n_weak_pairs,
    count(DISTINCT user_id) AS n_users,
    count(DISTINCT user_id) FILTER (wrong_rate > 0.3) AS n_weak_users,
    sum(n_wrong) / sum(n_finish + n_wrong + n_collect) AS pooled_rate
FROM user_point_rates
GROUP BY CUBE (subject, exam_year, area)
HAVING n_pairs > 0
