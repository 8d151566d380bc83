-- uses: account_events
SELECT as_of::DATE AS as_of, dim_account_id, max(event_date) AS latest_event,
       epoch_us(m.as_of) - epoch_us(max(event_date)) AS since_latest_activity_us,
       rank() OVER (PARTITION BY m.as_of ORDER BY max(event_date)) AS inactivity_rank
FROM wh_accounts
JOIN account_events USING (dim_account_id)
JOIN generate_series(TIMESTAMP '2023-02-01', TIMESTAMP '2024-01-01', INTERVAL 1 MONTH) m(as_of) ON event_date < m.as_of
GROUP BY m.as_of, dim_account_id
