-- Every line with its number of events and its fault, if any.
-- uses: list_lines, list_tokens
SELECT
    category,
    line,
    saved_at,
    CASE WHEN user_id IS NULL THEN 0 ELSE n_ids END AS n_events,
    CASE
        WHEN user_id IS NULL THEN 'bad_user_id'
        WHEN all_blank THEN 'missing_ids'
        WHEN any_unreadable THEN 'bad_question_id'
    END AS reason
FROM list_lines
JOIN (
    SELECT
        line_no,
        count(question_id) AS n_ids,
        bool_and(is_blank) AS all_blank,
        bool_or(NOT is_blank AND question_id IS NULL) AS any_unreadable
    FROM list_tokens
    GROUP BY line_no
) USING (line_no)
