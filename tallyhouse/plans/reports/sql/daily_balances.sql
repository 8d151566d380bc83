-- uses: account_events as counted_events, balances_by_day
SELECT * FROM balances_by_day
