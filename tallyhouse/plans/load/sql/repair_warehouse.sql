-- uses: kept_events as counted_events, balances_by_day
SELECT transaction_id, kept_transaction_id, transaction_id != kept_transaction_id AS is_deleted, closing_balance
FROM kept_ids f LEFT JOIN balances_by_day b ON b.dim_account_id = f.dim_account_id AND balance_date = event_date::DATE
