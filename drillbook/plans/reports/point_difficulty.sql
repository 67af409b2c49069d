-- uses: user_point_rates
SELECT
    point_key,
    subject,
    count(*) AS n_users,
    count(*) FILTER (wrong_rate > 0.3) AS n_weak_users,
    sum(n_wrong) / sum(n_finish + n_wrong + n_collect) AS pooled_rate,
    median(wrong_rate) AS median_rate,
    row_number() OVER (PARTITION BY subject ORDER BY n_weak_users DESC, point_key) AS place
FROM user_point_rates
GROUP BY point_key, subject
