-- uses: behaviour_events
WITH totals AS (
    SELECT
        user_id,
        count(*) FILTER (category = 'finish') AS n_correct,
        count(*) AS n_sum,
        (1000 * n_correct // n_sum + 5) // 10 * 0.01 AS accuracy,
        max(saved_at)::DATE AS submitted_on
    FROM behaviour_events
    WHERE category <> 'collect'
    GROUP BY user_id
)
SELECT user_id::VARCHAR AS row_key, 'accuracy_result' AS col_family, qualifier, cell_value
FROM totals, (
    VALUES
        ('correct', n_correct::VARCHAR),
        ('error', (n_sum - n_correct)::VARCHAR),
        ('sum', n_sum::VARCHAR),
        ('accuracy', accuracy::VARCHAR),
        ('submitTime', submitted_on::VARCHAR)
) fields (qualifier, cell_value)
WHERE cell_value IS NOT NULL
