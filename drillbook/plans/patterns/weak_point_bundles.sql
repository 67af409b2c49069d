-- uses: weak_sets
WITH RECURSIVE holders AS (
    SELECT user_id, point_id::VARCHAR AS points, point_id AS last_id, 1 AS n_points FROM weak_sets
    UNION ALL
    SELECT user_id, points || ',' || point_id, point_id, n_points + 1
    FROM holders JOIN weak_sets USING (user_id)
    WHERE point_id > last_id AND n_points < 4
    QUALIFY 50 * count(*) OVER (PARTITION BY points, point_id)
        >= (SELECT greatest(250, count(DISTINCT user_id)) FROM weak_sets)
)
SELECT points, n_points, count(*) AS n_users FROM holders WHERE n_points > 1 GROUP BY ALL
