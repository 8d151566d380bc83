-- uses: unnumbered_facts
SELECT row_number() OVER (ORDER BY src_pos DESC, dim_account_id DESC) AS transaction_id, * EXCLUDE (src_pos)
FROM unnumbered_facts
