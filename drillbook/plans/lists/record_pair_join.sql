-- uses: record_point_counts
SELECT
    user_id,
    point_key,
    coalesce(f.n_events, 0) AS n_finish,
    coalesce(w.n_events, 0) AS n_wrong,
    count(*) AS n_pairs
FROM (SELECT * FROM record_point_counts WHERE category = 'finish') f
FULL JOIN (SELECT * FROM record_point_counts WHERE category = 'wrong') w USING (user_id, point_key)
GROUP BY ALL
