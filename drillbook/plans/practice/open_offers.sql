-- Every indexed question of a user's weak topics that the user has not answered.
-- uses: weak_topics, question_narrow, behaviour_events
SELECT *
FROM weak_topics
JOIN question_narrow USING (subject, area, point_id)
ANTI JOIN (SELECT * FROM behaviour_events WHERE category <> 'collect') USING (user_id, question_id)
