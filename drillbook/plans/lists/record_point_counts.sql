-- uses: mapped_events
SELECT category, user_id, point_key, count(*) AS n_events
FROM mapped_events
GROUP BY line_no, category, user_id, point_key
