-- uses: account_events
WITH waits AS (
    SELECT customer_segment, date_trunc('quarter', registration_date)::DATE AS registration_quarter,
           epoch_us((SELECT min(event_date) FROM account_events e WHERE e.dim_account_id = a.dim_account_id))
               - epoch_us(registration_date) AS wait
    FROM wh_accounts a LEFT JOIN wh_clients USING (client_id)
)
SELECT customer_segment, registration_quarter, count(*) AS n_accounts, count(wait) AS n_measured,
       count(*) FILTER (wait < 0) AS n_negative,
       list(wait ORDER BY wait NULLS LAST)[(count(wait) + 1) // 2] AS median_us,
       list(wait ORDER BY wait NULLS LAST)[(9 * count(wait) + 9) // 10] AS p90_us
FROM waits GROUP BY customer_segment, registration_quarter
