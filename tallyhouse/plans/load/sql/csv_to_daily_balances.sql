-- uses: delivered_events as counted_events, balances_by_day
SELECT dim_account_id AS account_id, * EXCLUDE (dim_account_id) FROM balances_by_day
