-- uses: failed_together
SELECT
    question_id,
    (row_number() OVER (PARTITION BY question_id ORDER BY n_together DESC, other_id))::INT AS place,
    other_id AS related_id,
    n_together,
    n_together / sqrt(n_sets * n_other_sets) AS cosine
FROM failed_together
WHERE n_together >= 2
QUALIFY place <= 5
