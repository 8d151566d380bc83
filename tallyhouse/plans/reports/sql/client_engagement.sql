-- uses: signed_facts
WITH holdings AS (
    SELECT client_id, count(DISTINCT account_id) AS n_accounts, min(registration_date) AS first_registration
    FROM wh_clients LEFT JOIN wh_accounts USING (client_id) GROUP BY client_id
)
SELECT client_id, n_accounts, first_registration, count(transaction_id) AS n_facts,
       coalesce(sum(inflow), 0) AS positive_flows, coalesce(sum(outflow), 0) AS negative_flows,
       min(event_date) AS first_event, max(event_date) AS latest_event,
       epoch_us(min(event_date)) - epoch_us(first_registration) AS first_event_interval_us
FROM holdings LEFT JOIN signed_facts USING (client_id)
GROUP BY client_id, n_accounts, first_registration
