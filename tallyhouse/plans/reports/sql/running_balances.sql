-- uses: account_events
SELECT transaction_id, dim_account_id, row_number() OVER history AS event_no, event_date,
       lag(event_date) OVER history AS prev_activity_date, available_balance_delta,
       sum(coalesce(available_balance_delta, 0)) OVER history AS running_balance
FROM account_events
WINDOW history AS (PARTITION BY dim_account_id ORDER BY event_date, transaction_id)
