-- The distinct points in which each user is weak.
-- uses: weak_pairs
SELECT DISTINCT user_id, point_id FROM weak_pairs
