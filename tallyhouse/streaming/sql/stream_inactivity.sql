-- uses: running_balances
SELECT dim_account_id, count(*) AS n_facts, min(event_date) AS first_event, max(event_date) AS latest_event,
       max(epoch_us(event_date) - epoch_us(prev_activity_date)) AS max_inactivity_us
FROM running_balances
GROUP BY dim_account_id
