-- uses: user_point_rates, cell_latest
SELECT
    row_key,
    qualifier,
    cell_value,
    CASE WHEN wrong_rate IS NULL THEN 'no_activity' ELSE 'mastered' END AS reason,
    wrong_rate
FROM cell_latest
LEFT JOIN user_point_rates ON user_id::VARCHAR = row_key AND point_key = qualifier
WHERE store_table = 'grasp' AND col_family = 'base_info' AND coalesce(wrong_rate, 0) <= 0.3
