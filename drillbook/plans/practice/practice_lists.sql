-- uses: open_offers
SELECT
    user_id,
    (row_number() OVER (PARTITION BY user_id ORDER BY wrong_rate DESC, question_id))::INT AS place,
    question_id,
    wrong_rate
FROM (SELECT user_id, question_id, max(wrong_rate) AS wrong_rate FROM open_offers GROUP BY ALL)
QUALIFY place <= 10
