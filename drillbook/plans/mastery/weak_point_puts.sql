-- uses: weak_points_job
SELECT
    row_key,
    (position - 1) // 1000 AS put_no,
    count(*)::INT AS n_cells,
    string_agg(qualifier || '=' || cell_value, ',' ORDER BY position) AS cells
FROM (SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY qualifier) AS position FROM weak_points_job)
GROUP BY row_key, put_no
