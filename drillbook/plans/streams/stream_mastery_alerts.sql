-- uses: mapped_events
SELECT user_id, point_key, exported_on, CASE WHEN wrong_rate > 0.3 THEN 'weak' ELSE 'mastered' END AS alert, wrong_rate
FROM (
    SELECT DISTINCT
        user_id,
        point_key,
        exported_on,
        count(*) FILTER (category = 'wrong') OVER so_far / count(*) OVER so_far AS wrong_rate
    FROM mapped_events
    WINDOW so_far AS (PARTITION BY user_id, point_key ORDER BY exported_on)
)
QUALIFY
    (wrong_rate > 0.3) <> lag(wrong_rate > 0.3, 1, false) OVER (PARTITION BY user_id, point_key ORDER BY exported_on)
