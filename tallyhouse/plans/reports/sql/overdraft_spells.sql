-- uses: daily_balances_with_openings
WITH days AS (
    SELECT *, max(balance_date) OVER (PARTITION BY dim_account_id) AS final_day FROM daily_balances_with_openings
), overdrawn AS (
    SELECT *, balance_date - (row_number() OVER (PARTITION BY dim_account_id ORDER BY balance_date))::INT AS spell
    FROM days WHERE closing_balance < 0
)
SELECT dim_account_id, min(balance_date) AS first_day, max(balance_date) AS last_day, count(*)::INT AS n_days,
       min(closing_balance) AS lowest_balance, bool_or(balance_date = final_day) AS is_open
FROM overdrawn GROUP BY dim_account_id, spell
