-- uses: mapped_events
WITH days AS (
    SELECT
        user_id, subject, point_id, saved_at::DATE AS day,
        count(*) AS n, count(*) FILTER (category = 'wrong') AS n_wrong
    FROM mapped_events
    WHERE category <> 'collect' AND saved_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    today.subject,
    (earlier.n_wrong / earlier.n > 0.3)::INT AS was_weak,
    (1 << power)::INT AS min_gap_days,
    count(*) AS n_returns,
    sum(today.n)::BIGINT AS n_answers,
    sum(today.n_wrong) / sum(today.n) AS wrong_share
FROM days today
ASOF JOIN days earlier
    ON earlier.user_id = today.user_id AND earlier.subject = today.subject AND earlier.point_id = today.point_id
    AND earlier.day < today.day
JOIN range(31) powers(power) ON (today.day - earlier.day) >> power = 1
GROUP BY ALL
