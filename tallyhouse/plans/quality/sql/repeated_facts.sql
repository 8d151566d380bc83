-- uses: account_events
SELECT transaction_id, min(transaction_id) OVER copies AS original_id,
       dim_account_id, event_date, available_balance_delta, available_balance
FROM account_events
WINDOW copies AS (PARTITION BY dim_account_id, event_date, available_balance_delta, available_balance)
QUALIFY transaction_id > original_id
