-- Ordered pairs of questions on one point, with the numbers of wrong lines that hold each and both.
-- uses: mapped_events
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY question_id) AS n_sets
    FROM (SELECT DISTINCT line_no, point_id, question_id FROM mapped_events WHERE category = 'wrong')
)
SELECT a.question_id, b.question_id AS other_id, a.n_sets, b.n_sets AS n_other_sets, count(*) AS n_together
FROM members a JOIN members b USING (line_no, point_id)
WHERE a.question_id <> b.question_id
GROUP BY ALL
