-- uses: export_rows as raw_rows, typed_rows
SELECT src_pos, available_balance_delta, available_balance, n_unreadable
FROM typed_rows
JOIN (SELECT src_pos, count(*) FILTER (unreadable AND data_type = 'decimal(18,2)')::INT AS n_unreadable
      FROM typed_cells GROUP BY src_pos) USING (src_pos)
