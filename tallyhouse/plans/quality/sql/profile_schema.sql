-- uses: export_rows as raw_rows, typed_cells, export_columns
SELECT position, column_name,
       CASE WHEN position IN (3, 4, 5) THEN 'timestamp_ntz' WHEN position IN (6, 7) THEN 'decimal(18,2)'
            WHEN position IN (11, 14) THEN 'boolean' ELSE 'string' END AS data_type,
       count(value) FILTER (NOT unreadable) AS n_non_null, count(src_pos) - count(value) AS n_missing,
       count(*) FILTER (unreadable) AS n_unreadable
FROM export_columns LEFT JOIN typed_cells USING (column_name)
GROUP BY position, column_name
