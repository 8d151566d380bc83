-- uses: clean_ledger
SELECT DISTINCT account_id, balance_event_date, available_balance_delta, available_balance
FROM clean_ledger
WHERE account_id IS NOT NULL AND balance_event_date IS NOT NULL
