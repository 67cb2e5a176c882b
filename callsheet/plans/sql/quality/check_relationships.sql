-- uses: staged_cells, foreign_keys
SELECT table_name, column_name, row_id, cell AS missing_id
FROM staged_cells JOIN foreign_keys USING (table_name, column_name)
ANTI JOIN (SELECT column_name, cell FROM staged_cells WHERE is_key) USING (column_name, cell)
WHERE cell IS NOT NULL
