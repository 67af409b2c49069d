-- uses: user_point_rates
SELECT user_id, point_key, (wrong_rate > 0.3)::INT AS is_weak, wrong_rate FROM user_point_rates
