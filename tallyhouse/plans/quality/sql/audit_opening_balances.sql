-- uses: running_balances, latest_openings
WITH implied AS (
    SELECT r.dim_account_id, arg_min(t.available_balance - r.running_balance, r.event_no) AS implied_opening
    FROM running_balances r JOIN wh_transactions t USING (transaction_id)
    WHERE t.available_balance IS NOT NULL GROUP BY ALL
)
SELECT dim_account_id, implied_opening, opening AS supplied_opening,
       implied_opening - coalesce(opening, 0) AS difference
FROM implied LEFT JOIN latest_openings USING (dim_account_id)
WHERE difference != 0
