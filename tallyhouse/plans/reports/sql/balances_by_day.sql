-- The daily balances of counted_events.
WITH calendar AS (
    SELECT dim_account_id,
           unnest(generate_series(min(event_date::DATE), max(event_date::DATE), INTERVAL 1 DAY))::DATE AS balance_date
    FROM counted_events GROUP BY dim_account_id
), changes AS (
    SELECT dim_account_id, event_date::DATE AS balance_date, sum(available_balance_delta) AS change
    FROM counted_events GROUP BY ALL
), closed AS (
    SELECT dim_account_id, balance_date, coalesce(change, 0) AS balance_delta,
           sum(coalesce(change, 0)) OVER (PARTITION BY dim_account_id ORDER BY balance_date) AS closing_balance
    FROM calendar LEFT JOIN changes USING (dim_account_id, balance_date)
)
SELECT dim_account_id, balance_date, closing_balance - balance_delta AS starting_balance, balance_delta, closing_balance
FROM closed
