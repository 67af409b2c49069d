-- uses: list_lines, line_events, question_point_map
SELECT
    c.category,
    (SELECT count(*) FROM list_lines l WHERE l.category = c.category) AS n_lines,
    count(e.line_no) AS n_events,
    count(DISTINCT e.user_id) AS n_users,
    count(m.point_key) AS n_mapped,
    count(DISTINCT e.line_no || '/' || coalesce(m.point_key, '')) AS n_records
FROM (VALUES ('finish'), ('wrong'), ('collect')) c (category)
LEFT JOIN line_events e USING (category)
LEFT JOIN question_point_map m USING (question_id)
GROUP BY c.category
