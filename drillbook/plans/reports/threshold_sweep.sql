-- uses: user_point_rates
SELECT
    subject,
    tenths,
    count(*) FILTER (wrong_rate > tenths / 10) AS n_weak_pairs,
    count(DISTINCT user_id) FILTER (wrong_rate > tenths / 10) AS n_weak_users,
    count(*) FILTER (n_wrong / (n_finish + n_wrong) > tenths / 10) AS n_weak_without_collect
FROM (SELECT *, unnest(range(10))::INT AS tenths FROM user_point_rates)
GROUP BY subject, tenths
