-- uses: weak_sets
WITH members AS (SELECT *, count(*) OVER (PARTITION BY point_id) AS n_sets FROM weak_sets)
SELECT
    a.point_id,
    b.point_id AS other_point_id,
    count(*) AS n_both,
    n_both / a.n_sets AS confidence,
    confidence * (SELECT count(DISTINCT user_id) FROM weak_sets) / b.n_sets AS lift
FROM members a JOIN members b ON a.user_id = b.user_id AND a.point_id <> b.point_id
GROUP BY a.point_id, b.point_id, a.n_sets, b.n_sets
HAVING n_both >= 5
