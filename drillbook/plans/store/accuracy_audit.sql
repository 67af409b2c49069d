-- uses: cell_typed_record
SELECT row_key, 'missing_field' AS problem
FROM cell_typed_record
WHERE n_correct IS NULL OR n_error IS NULL OR n_sum IS NULL OR accuracy IS NULL
UNION ALL
SELECT row_key, 'bad_sum' FROM cell_typed_record WHERE n_correct::HUGEINT + n_error <> n_sum
UNION ALL
SELECT row_key, 'bad_accuracy' FROM cell_typed_record WHERE n_sum > 0 AND abs(accuracy - n_correct / n_sum) > 0.00501
