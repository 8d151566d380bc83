-- uses: daily_balances, account_events
WITH months AS (
    SELECT dim_account_id, date_trunc('month', balance_date)::DATE AS statement_month, count(*)::INT AS n_days,
           arg_min(starting_balance, balance_date) AS opening, arg_max(closing_balance, balance_date) AS closing,
           min(closing_balance) AS min_balance, (sum(closing_balance) * 100)::HUGEINT AS cents
    FROM daily_balances GROUP BY ALL
), flows AS (
    SELECT dim_account_id, date_trunc('month', event_date)::DATE AS statement_month,
           sum(inflow) AS inflow, sum(outflow) AS outflow
    FROM account_events GROUP BY ALL
)
SELECT dim_account_id, statement_month, n_days, opening AS opening_balance, coalesce(inflow, 0) AS positive_flows,
       coalesce(outflow, 0) AS negative_flows, closing AS closing_balance, min_balance,
       ((sign(cents) * ((2 * abs(cents) + n_days) // (2 * n_days)))::DECIMAL(35, 0) * 0.01)::DECIMAL(38, 2)
           AS average_balance
FROM months LEFT JOIN flows USING (dim_account_id, statement_month)
