-- uses: unnumbered_facts, clean_ledger
SELECT transaction_id, l.client_id, dim_date_id, dim_account_id, src_pos, account_id, account_holder,
       registration_date, balance_event_date, l.available_balance_delta, l.available_balance
FROM (SELECT row_number() OVER (ORDER BY src_pos DESC, dim_account_id DESC) AS transaction_id, * FROM unnumbered_facts)
JOIN clean_ledger l USING (src_pos)
WHERE l.client_id = 1
