-- uses: export_rows as raw_rows, raw_cells, export_columns
SELECT column_name, count(DISTINCT value) AS n_distinct
FROM export_columns LEFT JOIN raw_cells USING (column_name)
GROUP BY column_name
