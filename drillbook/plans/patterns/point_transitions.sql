-- uses: mapped_events
WITH visits AS (
    SELECT DISTINCT user_id, point_id, dense_rank() OVER (PARTITION BY user_id ORDER BY saved_at::DATE) AS day_no
    FROM mapped_events
    WHERE category <> 'collect' AND saved_at IS NOT NULL
)
SELECT
    a.point_id AS from_point_id,
    b.point_id AS to_point_id,
    count(*) AS n_transitions,
    count(DISTINCT a.user_id) AS n_users,
    count(*) / sum(count(*)) OVER (PARTITION BY a.point_id) AS out_share
FROM visits a JOIN visits b ON a.user_id = b.user_id AND b.day_no = a.day_no + 1 AND a.point_id <> b.point_id
GROUP BY a.point_id, b.point_id
