SELECT dim_account_id, initial_balance AS opening
FROM initial_balances
WHERE initial_balance IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dim_account_id ORDER BY recorded_at DESC NULLS LAST, initial_balance DESC) = 1
