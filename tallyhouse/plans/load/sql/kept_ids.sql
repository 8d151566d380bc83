-- Every fact with the id of the one that stands for its event.
-- uses: signed_facts
SELECT transaction_id, dim_account_id, event_date, available_balance_delta,
       if(a.account_id IS NULL OR event_date IS NULL, transaction_id, first_value(transaction_id) OVER event)
           AS kept_transaction_id
FROM signed_facts LEFT JOIN wh_accounts a USING (dim_account_id)
WINDOW event AS (PARTITION BY a.account_id, event_date, available_balance_delta, available_balance
                 ORDER BY dim_account_id, transaction_id)
