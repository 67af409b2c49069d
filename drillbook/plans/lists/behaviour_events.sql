-- uses: line_events
SELECT category, user_id, question_id, saved_at, exported_on FROM line_events
