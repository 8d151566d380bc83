-- uses: export_rows as raw_rows, typed_rows
SELECT * EXCLUDE (readable, holder_pos), dense_rank() OVER (ORDER BY holder_pos) AS client_id
FROM (SELECT *, min(src_pos) OVER (PARTITION BY account_holder) AS holder_pos FROM typed_rows WHERE readable)
