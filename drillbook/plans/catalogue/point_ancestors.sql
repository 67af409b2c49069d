WITH RECURSIVE edges AS (
    SELECT DISTINCT parent, child
    FROM (SELECT unnest(points) AS parent, unnest(points[2:]) AS child FROM questions)
    WHERE parent <> child
),
walks AS (
    SELECT parent AS ancestor_id, child AS point_id, 1 AS hops FROM edges
    UNION
    SELECT ancestor_id, child, hops + 1
    FROM walks JOIN edges ON parent = point_id
    WHERE child <> ancestor_id AND hops < (SELECT count(DISTINCT parent) FROM edges)
)
SELECT
    ancestor_id,
    point_id,
    min(hops) AS hops,
    EXISTS (SELECT 1 FROM walks back WHERE back.ancestor_id = w.point_id AND back.point_id = w.ancestor_id)
        AS in_cycle
FROM walks w
GROUP BY ancestor_id, point_id
