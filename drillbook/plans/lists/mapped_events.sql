-- The events whose question has a point.
-- uses: line_events, question_point_map
SELECT * FROM line_events JOIN question_point_map USING (question_id)
