-- uses: behaviour_events
SELECT
    category,
    user_id,
    chunk_no,
    concat_ws('_', user_id, chunk_no, string_agg(question_id::VARCHAR, ',' ORDER BY question_id)) AS line
FROM (
    SELECT
        *,
        ((row_number() OVER (PARTITION BY category, user_id ORDER BY question_id) - 1) // 1000)::INT AS chunk_no
    FROM behaviour_events
)
GROUP BY category, user_id, chunk_no
