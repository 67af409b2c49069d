-- The rates that are above the threshold.
-- uses: user_point_rates
SELECT * FROM user_point_rates WHERE 10 * n_wrong > 3 * (n_finish + n_wrong + n_collect)
