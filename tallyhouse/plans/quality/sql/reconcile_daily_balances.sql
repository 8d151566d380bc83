-- uses: account_events, daily_balances
WITH reports AS (
    SELECT dim_account_id, event_date::DATE AS balance_date,
           last(available_balance ORDER BY event_date, transaction_id) AS reported_balance
    FROM account_events WHERE available_balance IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT reports.*, closing_balance, reported_balance - closing_balance AS difference
    FROM reports JOIN daily_balances USING (dim_account_id, balance_date)
)
SELECT *, difference - lag(difference) OVER (PARTITION BY dim_account_id ORDER BY balance_date) AS drift FROM compared
