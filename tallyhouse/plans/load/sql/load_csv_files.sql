-- uses: csv_scan as raw_rows, typed_rows
SELECT file_name, count(r.line_no) AS n_records, count(*) FILTER (NOT well_formed) AS n_malformed,
       count(*) FILTER (NOT readable) AS n_unreadable, count(*) FILTER (readable) AS n_loaded,
       coalesce(sum(t.available_balance_delta) FILTER (readable), 0) AS delta_total
FROM (SELECT DISTINCT file_name FROM export_lines)
LEFT JOIN csv_records r USING (file_name)
LEFT JOIN raw_rows USING (file_name, line_no)
LEFT JOIN typed_rows t USING (src_pos)
GROUP BY file_name
