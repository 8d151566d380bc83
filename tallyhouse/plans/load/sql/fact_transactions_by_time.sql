-- uses: unnumbered_facts
SELECT row_number() OVER (ORDER BY dim_date_id, src_pos, dim_account_id) AS transaction_id, * EXCLUDE (src_pos)
FROM unnumbered_facts
