-- The account events of the stored table (version 'old') and of that table with the staged batch ('new').
-- uses: append_load
SELECT {'version': version, 'id': dim_account_id} AS dim_account_id, event_date, available_balance_delta
FROM (SELECT 'old' AS version, * FROM wh_transactions UNION ALL SELECT 'new', * FROM append_load) t
JOIN wh_dates USING (dim_date_id)
WHERE t.dim_account_id IS NOT NULL AND event_date IS NOT NULL
