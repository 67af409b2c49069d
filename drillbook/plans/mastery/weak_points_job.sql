-- uses: weak_pairs
SELECT
    user_id::VARCHAR AS row_key,
    'base_info' AS col_family,
    point_key AS qualifier,
    wrong_rate::VARCHAR AS cell_value
FROM weak_pairs
