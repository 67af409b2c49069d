-- The events, each with the number of its line.
-- uses: list_tokens
SELECT line_no, category, user_id, question_id, saved_at, exported_on
FROM list_tokens
WHERE user_id IS NOT NULL AND question_id IS NOT NULL
