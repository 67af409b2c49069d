-- uses: question_narrow, cell_latest
WITH served AS (
    SELECT DISTINCT
        row_key,
        TRY_CAST(regexp_extract(token, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT) AS question_id
    FROM (
        SELECT row_key, unnest(string_split(cell_value, ',')) AS token
        FROM cell_latest
        WHERE store_table = 'point_question' AND col_family = 'question_info' AND qualifier = 'questions'
    )
    WHERE question_id IS NOT NULL
),
fresh AS (SELECT DISTINCT concat_ws(':', subject, area, point_id) AS row_key, question_id FROM question_narrow)
SELECT
    row_key,
    count(served.question_id) AS n_stored,
    count(fresh.question_id) AS n_fresh,
    count(*) - n_stored AS n_missing,
    count(*) - n_fresh AS n_extra
FROM served FULL JOIN fresh USING (row_key, question_id)
GROUP BY row_key
HAVING n_missing + n_extra > 0
