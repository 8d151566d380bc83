-- uses: clean_ledger
SELECT row_number() OVER (ORDER BY min(src_pos)) AS dim_account_id,
       account_id, client_id, registration_date, acc_currency_code
FROM clean_ledger
GROUP BY account_id, client_id, registration_date, acc_currency_code
