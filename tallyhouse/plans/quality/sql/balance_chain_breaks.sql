-- uses: account_events
SELECT *, available_balance - expected_balance AS difference
FROM (SELECT transaction_id, dim_account_id, event_date, lag(transaction_id) OVER history AS previous_transaction_id,
             lag(available_balance::DECIMAL(38, 2)) OVER history + available_balance_delta AS expected_balance,
             available_balance
      FROM account_events
      WINDOW history AS (PARTITION BY dim_account_id ORDER BY event_date, transaction_id))
WHERE available_balance != expected_balance
