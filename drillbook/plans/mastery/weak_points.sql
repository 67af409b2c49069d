-- uses: weak_pairs
SELECT user_id, point_key, 1 AS is_weak, wrong_rate FROM weak_pairs
