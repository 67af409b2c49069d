-- uses: mapped_events
SELECT
    user_id,
    point_key,
    count(*) FILTER (category = 'wrong') AS n_wrong,
    count(*) AS n_events,
    n_wrong / n_events AS wrong_rate,
    max(exported_on) AS last_exported_on
FROM mapped_events
GROUP BY user_id, point_key
HAVING 10 * n_wrong > 3 * n_events
