-- uses: failed_together
WITH RECURSIVE links AS (
    SELECT question_id, other_id
    FROM failed_together
    WHERE n_together >= 3 AND 10 * n_together >= n_sets + n_other_sets - n_together
),
reached AS (
    SELECT question_id, question_id AS origin FROM links
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (question_id) WHERE origin < other_id
)
SELECT question_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY question_id
