SELECT * FROM wh_transactions
UNION ALL
SELECT (SELECT coalesce(max(transaction_id), 0) FROM wh_transactions) + row_number() OVER (ORDER BY load_pos),
       * EXCLUDE (load_pos)
FROM staged_transactions
WHERE (dim_date_id IS NULL OR dim_date_id IN (SELECT dim_date_id FROM wh_dates))
  AND (dim_account_id IS NULL OR dim_account_id IN (SELECT dim_account_id FROM wh_accounts))
  AND (client_id IS NULL OR client_id IN (SELECT client_id FROM wh_clients))
