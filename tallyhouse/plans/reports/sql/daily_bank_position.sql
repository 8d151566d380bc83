-- uses: daily_balances
WITH held AS (
    SELECT dim_account_id, balance_date, closing_balance AS balance FROM daily_balances
    UNION ALL
    SELECT dim_account_id,
           unnest(generate_series(max(balance_date) + 1, (SELECT max(balance_date) FROM daily_balances),
                                  INTERVAL 1 DAY))::DATE,
           arg_max(closing_balance, balance_date)
    FROM daily_balances GROUP BY dim_account_id
)
SELECT acc_currency_code, balance_date, count(*) AS n_accounts, count(*) FILTER (balance < 0) AS n_overdrawn,
       sum(greatest(balance, 0)) AS deposits, sum(least(balance, 0)) AS overdrafts
FROM held LEFT JOIN wh_accounts USING (dim_account_id)
GROUP BY ALL
