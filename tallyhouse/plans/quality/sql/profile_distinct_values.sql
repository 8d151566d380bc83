-- uses: export_rows as raw_rows, raw_cells
SELECT column_name, value, min(src_pos) AS first_pos FROM raw_cells GROUP BY ALL
