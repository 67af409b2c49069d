-- uses: point_transitions
WITH RECURSIVE nodes AS (
    SELECT from_point_id AS point_id FROM point_transitions UNION SELECT to_point_id FROM point_transitions
),
flows AS (
    SELECT from_point_id, to_point_id, out_share FROM point_transitions
    UNION ALL
    SELECT point_id, point_id, 0 FROM nodes
    UNION ALL
    SELECT point_id, unnest((SELECT list(point_id) FROM nodes)), 1 / (SELECT count(*) FROM nodes)
    FROM nodes
    WHERE point_id NOT IN (SELECT from_point_id FROM point_transitions)
),
scores AS (
    SELECT 0 AS iteration, point_id, 1 / (SELECT count(*) FROM nodes) AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, to_point_id, 0.15 / (SELECT count(*) FROM nodes) + 0.85 * sum(score * out_share)
    FROM scores JOIN flows ON from_point_id = point_id
    WHERE iteration < 20
    GROUP BY iteration, to_point_id
)
SELECT point_id, score FROM scores WHERE iteration = 20
