SELECT
    store_table,
    row_key,
    coalesce(n_requests, 0) AS n_deletes,
    CASE WHEN n_requests IS NULL THEN 0 ELSE coalesce(n_versions, 0) END AS n_removed,
    CASE WHEN n_requests IS NULL THEN n_versions ELSE 0 END AS n_left
FROM (SELECT store_table, row_key, count(*) AS n_versions FROM (SELECT DISTINCT * FROM store_cells) GROUP BY ALL)
FULL JOIN (
    SELECT store_table, row_key, count(DISTINCT mutation_id) AS n_requests
    FROM store_mutations
    WHERE op = 'delete'
    GROUP BY ALL
) USING (store_table, row_key)
