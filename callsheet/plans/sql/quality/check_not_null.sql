-- uses: staged_cells, required_columns
SELECT table_name, column_name, row_id FROM staged_cells JOIN required_columns USING (table_name, column_name)
WHERE cell IS NULL
