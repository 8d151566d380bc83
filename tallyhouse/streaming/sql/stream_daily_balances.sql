-- uses: daily_balances
SELECT * FROM daily_balances
