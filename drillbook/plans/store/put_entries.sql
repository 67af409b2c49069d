-- The complete entries of all puts, each with its place in its put.
SELECT store_table, row_key, entry.col_family, entry.qualifier, entry.cell_value, version_ts, mutation_id, entry_no
FROM (SELECT *, unnest(cells) AS entry, generate_subscripts(cells, 1) AS entry_no FROM store_mutations)
WHERE op = 'put' AND entry.col_family IS NOT NULL AND entry.qualifier IS NOT NULL AND entry.cell_value IS NOT NULL
