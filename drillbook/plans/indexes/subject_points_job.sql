-- uses: question_narrow
SELECT
    concat_ws(':', subject, area) AS row_key,
    'point_info' AS col_family,
    'points' AS qualifier,
    string_agg(point_id::VARCHAR, ',' ORDER BY point_id) AS cell_value
FROM (SELECT DISTINCT subject, area, point_id FROM question_narrow)
GROUP BY row_key
