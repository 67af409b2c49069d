-- uses: checked_lines
SELECT
    category,
    saved_at::DATE AS saved_on,
    count(*) AS n_lines,
    count(reason) AS n_rejected,
    sum(n_events)::BIGINT AS n_events
FROM (SELECT DISTINCT * FROM checked_lines)
GROUP BY ALL
