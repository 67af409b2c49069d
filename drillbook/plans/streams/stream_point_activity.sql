-- uses: mapped_events
SELECT
    subject,
    point_id,
    saved_on,
    count(*) FILTER (category = 'finish' AND NOT is_late) AS n_finish,
    count(*) FILTER (category = 'wrong' AND NOT is_late) AS n_wrong,
    count(*) FILTER (category = 'collect' AND NOT is_late) AS n_collect,
    count(*) FILTER (is_late) AS n_late
FROM (SELECT *, saved_at::DATE AS saved_on, exported_on > saved_on + 3 AS is_late FROM mapped_events)
WHERE saved_on IS NOT NULL
GROUP BY ALL
