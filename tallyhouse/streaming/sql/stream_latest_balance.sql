-- uses: clean_ledger
SELECT account_id, src_pos, balance_event_date, available_balance, acc_currency_code
FROM clean_ledger
WHERE account_id IS NOT NULL AND balance_event_date IS NOT NULL AND available_balance IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY balance_event_date DESC, src_pos) = 1
