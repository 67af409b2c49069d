-- Every token of every line, as a question id (null unless an integer).
-- uses: list_lines
SELECT
    *,
    regexp_full_match(token, '[[:space:]]*') AS is_blank,
    TRY_CAST(regexp_extract(token, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT) AS question_id
FROM (SELECT line_no, category, user_id, saved_at, exported_on, unnest(tokens) AS token FROM list_lines)
