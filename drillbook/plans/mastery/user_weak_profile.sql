-- uses: weak_pairs
SELECT
    user_id,
    count(*) AS n_weak,
    max(wrong_rate) AS worst_rate,
    string_agg(point_key, ',' ORDER BY wrong_rate, point_key) AS points
FROM weak_pairs
GROUP BY user_id
