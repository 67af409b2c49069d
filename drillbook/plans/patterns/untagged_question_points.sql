-- uses: line_events, question_point_map
WITH RECURSIVE members AS (SELECT DISTINCT line_no, question_id FROM line_events),
untagged AS (SELECT * FROM members ANTI JOIN question_point_map USING (question_id)),
neighbours AS (
    SELECT u.question_id, m.question_id AS voter_id, count(*) AS n_sets
    FROM untagged u JOIN members m ON u.line_no = m.line_no AND u.question_id <> m.question_id
    GROUP BY ALL
),
point_labels AS (
    SELECT 0 AS iteration, question_id, point_id, NULL::BIGINT AS n_votes FROM question_point_map
    UNION ALL (
        SELECT iteration + 1, question_id, point_id, n_votes FROM point_labels WHERE iteration < 3 AND n_votes IS NULL
        UNION ALL
        SELECT iteration + 1, n.question_id, point_id, sum(n_sets)
        FROM neighbours n JOIN point_labels l ON l.question_id = voter_id
        WHERE iteration < 3
        GROUP BY iteration, n.question_id, point_id
        QUALIFY row_number() OVER (PARTITION BY n.question_id ORDER BY sum(n_sets) DESC, point_id) = 1
    )
)
SELECT question_id, point_id, coalesce(n_votes, 0) AS n_votes
FROM (SELECT DISTINCT question_id FROM untagged)
LEFT JOIN (SELECT * FROM point_labels WHERE iteration = 3) USING (question_id)
