-- uses: user_point_rates
SELECT
    *,
    rank() OVER (PARTITION BY subject ORDER BY wrong_rate) AS place,
    (rank() OVER (PARTITION BY subject ORDER BY wrong_rate DESC) - 1) / count(*) OVER (PARTITION BY subject)
        AS beaten_share
FROM (
    SELECT subject, user_id, sum(n_wrong) / sum(n_finish + n_wrong + n_collect) AS wrong_rate
    FROM user_point_rates
    GROUP BY subject, user_id
)
