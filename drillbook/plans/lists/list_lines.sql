-- Every line of the three lists with a number of its own, its user (null unless an integer) and its tokens.
SELECT
    row_number() OVER (ORDER BY category, line, saved_at, exported_on) AS line_no,
    *,
    TRY_CAST(regexp_extract(split_part(line, '_', 1), '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT)
        AS user_id,
    string_split(split_part(line, '_', 3), ',') AS tokens
FROM (
    SELECT 'finish' AS category, line, saved_at, exported_on FROM finish_lines
    UNION ALL
    SELECT 'wrong', line, saved_at, exported_on FROM wrong_lines
    UNION ALL
    SELECT 'collect', line, saved_at, exported_on FROM collect_lines
)
