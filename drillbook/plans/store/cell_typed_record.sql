-- uses: cell_latest
SELECT
    row_key,
    max(as_integer) FILTER (qualifier = 'correct') AS n_correct,
    max(as_integer) FILTER (qualifier = 'error') AS n_error,
    max(as_integer) FILTER (qualifier = 'sum') AS n_sum,
    max(as_decimal) FILTER (qualifier = 'accuracy' AND isfinite(as_decimal)) AS accuracy,
    max(cell_value) FILTER (qualifier = 'submitTime') AS submit_time,
    max(as_integer) FILTER (qualifier = 'evaluationAnswerTime') AS answer_time
FROM (
    SELECT
        *,
        regexp_replace(cell_value, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS trimmed,
        TRY_CAST(regexp_extract(trimmed, '^[+-]?[0-9]+$') AS BIGINT) AS as_integer,
        TRY_CAST(regexp_extract(trimmed, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS DOUBLE)
            AS as_decimal
    FROM cell_latest
    WHERE store_table = 'accuracy' AND col_family = 'accuracy_result'
)
GROUP BY row_key
