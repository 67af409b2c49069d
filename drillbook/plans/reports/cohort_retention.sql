-- uses: mapped_events
WITH weeks AS (
    SELECT DISTINCT user_id, subject, date_trunc('week', saved_at)::DATE AS week
    FROM mapped_events WHERE category <> 'collect' AND saved_at IS NOT NULL
),
members AS (SELECT user_id, subject, min(week) AS cohort_week FROM weeks GROUP BY ALL),
cohorts AS (SELECT subject, cohort_week, count(*) AS n_cohort FROM members GROUP BY ALL)
SELECT
    w.subject,
    cohort_week,
    ((w.week - cohort_week) // 7)::INT AS week_no,
    n_cohort,
    count(*) AS n_active,
    count(*) FILTER (w.week > cohort_week AND earlier.week IS NULL) AS n_returned,
    count(*) / n_cohort AS retention
FROM weeks w
JOIN members USING (user_id, subject)
JOIN cohorts USING (subject, cohort_week)
LEFT JOIN weeks earlier ON earlier.user_id = w.user_id AND earlier.subject = w.subject AND earlier.week = w.week - 7
GROUP BY w.subject, cohort_week, w.week, n_cohort
