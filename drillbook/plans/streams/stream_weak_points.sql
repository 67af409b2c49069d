-- uses: weak_pairs
SELECT user_id, point_key, n_finish, n_wrong, n_collect, wrong_rate FROM weak_pairs
