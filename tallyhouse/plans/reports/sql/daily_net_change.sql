-- uses: account_events
SELECT dim_account_id, event_date::DATE AS balance_date, coalesce(sum(available_balance_delta), 0) AS balance_delta
FROM account_events
GROUP BY ALL
