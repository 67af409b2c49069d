-- The topics under which each user's weak pairs lie, with the pair's rate.
-- uses: weak_pairs, valid_questions
SELECT user_id, subject, area, topic_id AS point_id, wrong_rate
FROM weak_pairs JOIN (SELECT DISTINCT point_key, topic_id FROM valid_questions) USING (point_key)
