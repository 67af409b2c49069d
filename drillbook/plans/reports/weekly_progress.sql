-- uses: mapped_events
SELECT
    user_id,
    subject,
    week_start,
    n_events,
    n_wrong / n_events AS week_rate,
    sum(n_wrong) OVER in_time / sum(n_events) OVER in_time AS running_rate,
    lag(n_wrong / n_events) OVER in_time AS previous_rate
FROM (
    SELECT
        user_id,
        subject,
        date_trunc('week', saved_at)::DATE AS week_start,
        count(*) AS n_events,
        count(*) FILTER (category = 'wrong') AS n_wrong
    FROM mapped_events
    WHERE saved_at IS NOT NULL
    GROUP BY ALL
)
WINDOW in_time AS (PARTITION BY user_id, subject ORDER BY week_start)
