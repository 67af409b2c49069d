-- uses: behaviour_events
SELECT user_id, question_id, w.saved_at AS wrong_at, min(f.saved_at) AS corrected_at
FROM behaviour_events w JOIN behaviour_events f USING (user_id, question_id)
WHERE w.category = 'wrong' AND f.category = 'finish'
    AND f.saved_at > w.saved_at AND f.saved_at <= w.saved_at + INTERVAL 168 HOUR
GROUP BY ALL
