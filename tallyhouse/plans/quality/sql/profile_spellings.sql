-- uses: export_rows as raw_rows, raw_cells
SELECT column_name, regexp_replace(regexp_replace(value, '[0-9]', '9', 'g'), '[A-Za-z]+', 'a', 'g') AS pattern,
       count(*) AS n_rows, arg_min(value, src_pos) AS example
FROM raw_cells
WHERE value IS NOT NULL AND (column_name LIKE '%date' OR column_name LIKE 'available%')
GROUP BY ALL
