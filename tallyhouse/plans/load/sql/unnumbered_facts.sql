-- uses: clean_ledger, dim_accounts, dim_dates
SELECT l.src_pos, d.dim_date_id, a.dim_account_id, l.client_id, l.available_balance_delta, l.available_balance
FROM clean_ledger l
JOIN dim_dates d ON d.event_date IS NOT DISTINCT FROM l.balance_event_date
JOIN dim_accounts a ON a.account_id IS NOT DISTINCT FROM l.account_id
