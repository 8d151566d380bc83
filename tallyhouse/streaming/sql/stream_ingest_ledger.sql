-- uses: clean_ledger
SELECT src_pos, account_id, account_holder, balance_event_date,
       available_balance_delta, available_balance, acc_currency_code
FROM clean_ledger
