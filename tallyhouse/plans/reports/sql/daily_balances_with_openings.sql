-- uses: daily_balances, latest_openings
SELECT dim_account_id, balance_date, starting_balance + coalesce(opening, 0) AS starting_balance, balance_delta,
       closing_balance + coalesce(opening, 0) AS closing_balance
FROM daily_balances LEFT JOIN latest_openings USING (dim_account_id)
