-- uses: merged_ledger, merge_accounts, extend_dates
WITH stored AS (
    SELECT account_id, event_date, available_balance_delta, available_balance
    FROM wh_transactions JOIN wh_accounts USING (dim_account_id) JOIN wh_dates USING (dim_date_id)
), fresh AS (
    SELECT * FROM merged_ledger l
    ANTI JOIN stored s ON s.account_id = l.account_id AND s.event_date = l.balance_event_date
     AND s.available_balance_delta IS NOT DISTINCT FROM l.available_balance_delta
     AND s.available_balance IS NOT DISTINCT FROM l.available_balance
)
SELECT (SELECT coalesce(max(transaction_id), 0) FROM wh_transactions)
           + row_number() OVER (ORDER BY l.src_pos DESC) AS transaction_id,
       min(d.dim_date_id) AS dim_date_id, min(a.dim_account_id) AS dim_account_id,
       l.client_id, l.available_balance_delta, l.available_balance
FROM fresh l
JOIN (FROM wh_dates UNION ALL FROM extend_dates) d ON d.event_date IS NOT DISTINCT FROM l.balance_event_date
JOIN merge_accounts a
  ON a.account_id IS NOT DISTINCT FROM l.account_id AND a.client_id = l.client_id
 AND a.registration_date IS NOT DISTINCT FROM l.registration_date
 AND a.acc_currency_code IS NOT DISTINCT FROM l.acc_currency_code
GROUP BY l.src_pos, l.client_id, l.available_balance_delta, l.available_balance
