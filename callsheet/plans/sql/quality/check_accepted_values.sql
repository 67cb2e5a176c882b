-- uses: staged_cells, accepted_lists
SELECT table_name, column_name, cell AS bad_value, count(*) AS row_count
FROM staged_cells JOIN accepted_lists USING (table_name, column_name)
WHERE NOT list_contains(accepted, cell)
GROUP BY ALL
