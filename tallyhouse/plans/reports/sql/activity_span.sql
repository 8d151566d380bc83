-- uses: account_events
SELECT dim_account_id, min(event_date) AS first_event, max(event_date) AS latest_event,
       (latest_event::DATE - first_event::DATE + 1)::INT AS n_days
FROM account_events
GROUP BY dim_account_id
