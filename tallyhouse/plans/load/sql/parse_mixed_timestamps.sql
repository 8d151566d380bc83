-- uses: export_rows as raw_rows, typed_rows
SELECT src_pos, birth_date, registration_date, balance_event_date, n_unreadable
FROM typed_rows
JOIN (SELECT src_pos, count(*) FILTER (unreadable AND data_type = 'timestamp_ntz')::INT AS n_unreadable
      FROM typed_cells GROUP BY src_pos) USING (src_pos)
